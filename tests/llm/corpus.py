"""Small test corpora. All text is synthetic."""

import random
import re

SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    _fields _row _rank _doc _variant _was_null _doc_id _text_key _key _spans _stratum _step
    row block words count label hash first group a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Padded   with\tSPACE \r\n\n",
    "no break and\u0085other\x1cspaces\x00",
    "日本語の文 😀 é İSTANBUL ΟΔΟΣ ▁marked",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    "12345 ### ?!",
]

SYLLABLES = {
    "en": "th he in er an ing ou wh".split(),
    "de": "sch ung keit ä ü ch tz ein".split(),
    "es": "ción ñ ado ll que ía os rr".split(),
    "ru": "ст но ени ов ть пр ый ск".split(),
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words=80, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def with_edge_case_rows(texts):
    """Assign IDs to texts and append edge cases, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[1],
        (2, generate_text("other")),
        (None, texts[0]),
        (None, generate_text("no id")),
    ]
