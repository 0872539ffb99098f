"""Supported file formats and the options needed for lossless round trips."""

# RFC 4180 quoting. Spark's defaults escape with backslashes and drop NUL characters inside quotes.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"', "multiLine": "true"}

_CSV = {
    **CSV_QUOTING,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_OPTIONS = {"csv": _CSV, "json": {}, "orc": {}, "parquet": {}}

FILE_FORMATS = tuple(_OPTIONS)


def format_options(file_format: str) -> dict[str, str]:
    """Return the reader and writer options for `file_format`."""
    if file_format not in _OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
        )
    return dict(_OPTIONS[file_format])
