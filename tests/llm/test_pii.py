"""PII detection and redaction tests. All addresses, accounts and numbers are synthetic."""

import random
import re

from tallydock.llm.pii import CORE_RECOGNIZERS, find_personal_data, redact
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import with_edge_case_rows


def extract_digits(text):
    return [int(char) for char in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 16 <= len(extract_digits(x)) <= 19 and passes_luhn(x),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 8 <= len(extract_digits(x)) <= 15),
}
FRAGMENTS = [
    *"@@..  -+_%(é😀\n",
    *"a b.c ann@example.org 1 25 256 0000000000007 10.0.0.1 4111111111111111 4111".split(),
    "+1 (555) 010-9999",
    "4111 1111-1111 1111",
]


def find_reference_spans(text):
    return sorted(
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_core_spans_match_reference_regexes(documents, passed_through):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1500)]
    rows = with_edge_case_rows(
        [*texts, "a@b.c_d@e.f", "999.1.1.1.1", "1.2.3.4.5.6.7.8"]
    )
    actual_rows = passed_through(find_personal_data(documents(rows)))
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        core_spans = sorted(
            span[:3] for span in row.spans if span.kind in REFERENCE_PII_RULES
        )
        assert core_spans == find_reference_spans(row.text), row.text
        for span in row.spans:
            span_bytes = row.text.encode()[span.byte_start : span.byte_end]
            assert span_bytes.decode() == row.text[span.start : span.end]


def test_redaction_depends_on_checksums_and_context(documents):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 BIC": "pay <IBAN> BIC",
        "pay GB82WEST12345698765432.": "pay <IBAN>.",
        "pay GB83WEST12345698765432.": "pay GB83WEST12345698765432.",
        "my Amex 378282246310005": "my Amex <SHORT_CARD>",
        "my Amex 378282246310006": "my Amex 378282246310006",
        "row 378282246310005": "row 378282246310005",
        "SSN: 078-05-1120": "SSN: <SSN>",
        "part 078-05-1120": "part 078-05-1120",
        "Téléphone 01 99 00 12 34": "Téléphone <LOCAL_PHONE>",
        "hotel 01 99 00 12 34": "hotel 01 99 00 12 34",
        "at 2001:db8::17 at 12:30:45": "at <IPV6> at 12:30:45",
        "+1 (555) 010-9999 4111111111111111": "<US_PHONE> <ADJOINED_CARD>",
        "😀 root@10.0.0.1 é 10.0.0.2": "😀 <EMAIL> é <IP>",
        "Version 2.0 of 2024-03-01": "Version 2.0 of 2024-03-01",
        "": "",
        None: None,
    }
    redacted_df = redact(find_personal_data(documents(list(enumerate(cases)))))
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_context_adjusts_score_without_dropping_core_spans(documents):
    rows = list(
        enumerate(["version 10.0.0.1", "see 10.0.0.1", "10.0.0.1 is the server"])
    )
    pii_df = find_personal_data(documents(rows), CORE_RECOGNIZERS)
    assert_rows(
        pii_df.select("doc_id", "spans.score"), [(0, [0.55]), (1, [0.7]), (2, [1.0])]
    )


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(documents):
    texts = ["a" * 400_000 + "@", "1" * 400_000, "1 " * 200_000, "+1" + "." * 400_000]
    rows = [*enumerate(texts), (4, "a@b" + ".c" * 200_000), (5, "é a@b.c " * 30_000)]
    redacted_df = redact(find_personal_data(documents(rows))).select("doc_id", "text")
    assert_rows(
        redacted_df, [*enumerate(texts), (4, "<EMAIL>"), (5, "é <EMAIL> " * 30_000)]
    )


def test_redaction_handles_empty_input_and_uses_no_python_udfs(documents):
    redacted_df = redact(find_personal_data(documents([])))
    assert_rows(redacted_df, [])
    assert "Python" not in get_physical_plan(
        redact(find_personal_data(documents([(1, "")])))
    )
