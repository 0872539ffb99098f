"""Named batch jobs: each reads from storage, writes its outputs and then commits its run."""
