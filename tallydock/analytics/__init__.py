"""Business rules and reports on visits, stores, users and items, as pure transformations."""
