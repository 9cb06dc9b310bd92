"""Test PII rules against reference regexes, and the additional matches found by bootstrapping.

All addresses, numbers and keys here are synthetic test data.
"""

import re

from pyspark.sql.functions import col

from ledgerloom.llm.personal_data import BootstrapConfig, find_personal_data, redact


def digits(value: str) -> list[int]:
    return [int(digit) for digit in value if digit.isdigit()]


def passes_luhn(value: str) -> bool:
    terms = (digit * (pos % 2 + 1) for pos, digit in enumerate(reversed(digits(value))))
    return (
        14 <= len(digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def brute_force_pii_spans(text: str | None) -> list[tuple]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def get_context_matches(result_df) -> dict[str, str]:
    spans = [(row.text, span) for row in result_df.collect() for span in row.spans]
    return {
        text[s.start : s.end]: s.kind for text, s in spans if s.found_by == "context"
    }


def test_rules_match_brute_force(documents, rng, assert_built_in_only):
    parts = ["a@b.cc", "x_y", "@", ".", "-", " ", "+", "+1 (555) 010-0199", "1.2.3.4"]
    parts += ["256", "0007", "4111 1111 1111 1111", "4111111111111112", "😀", "é"]
    parts += ["\n", "%", "99999999999", "(", "1."]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [None, "", "a@b.c_d@e.f", "999.1.1.1.1", "1.2.3.4.5.6.7.8"]
    texts += [texts[0], "1.1.1.1, " * 3000]
    result_df = find_personal_data(documents(texts))
    for row in result_df.collect():
        assert [
            span[:3] for span in row.spans if span.found_by == "rule"
        ] == brute_force_pii_spans(row.text)
    assert result_df.count() == len(texts)
    assert_built_in_only(result_df)


def test_long_inputs_avoid_catastrophic_backtracking_and_stack_overflow(documents):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "1",
        "1 " * 150_000,
        "me@a" + ".b" * 150_000,
    ]
    rows = sorted(find_personal_data(documents(texts)).collect())
    actual = [[span[:3] for span in row.spans] for row in rows]
    assert actual == [[], [], [], [(0, 300_004, "email")]]


def test_bootstrapping_finds_unseen_identifiers_from_seeds(documents):
    texts = [f"Please ring me on +1 555 010 {1000 + n} today" for n in range(200)]
    local_numbers = [f"010-{2000 + n}" for n in range(12)]
    texts += [f"Or ring me on {number}." for number in local_numbers]
    # No seed follows "Fax", so that pattern can only be learned from first-round matches.
    texts += [f"Fax: {number}" for number in [*local_numbers, "010-3000"]]
    texts += [
        "Seen elsewhere, 010-2000 is still a phone",
        "ring me on 2024",
        "ring me on A1234567",
    ]
    texts += [f"Order number {77_000_000 + n}" for n in range(20)]
    texts += ["Order number +1 555 010 9999"] * 200

    one_round_df = find_personal_data(documents(texts), BootstrapConfig(rounds=1))
    assert get_context_matches(one_round_df) == dict.fromkeys(local_numbers, "phone")
    result_df = find_personal_data(documents(texts))
    assert get_context_matches(result_df) == dict.fromkeys(
        [*local_numbers, "010-3000"], "phone"
    )
    assert result_df.filter(col("text").startswith("Seen")).first().spans


def test_custom_seeds_bootstrap_pii_type_without_a_rule(documents, frame):
    patient_ids = [f"PT-{400_000 + n}" for n in range(10)]
    seed_rows = [(patient_id, "patient") for patient_id in [*patient_ids[:9], None]]
    seeds_df = frame("value string, kind string", *seed_rows)
    result_df = find_personal_data(
        documents([f"Patient {patient_id} left" for patient_id in patient_ids]),
        seeds=seeds_df,
    )
    assert get_context_matches(result_df) == dict.fromkeys(patient_ids, "patient")


def test_redaction_handles_overlapping_spans_and_column_name_collisions(frame):
    cases = {
        "é😀 a@b.cc, 1.2.3.4": "é😀 [email], [ip]",
        "to me@1.2.3.4.example now": "to [email] now",
        f'key = "{"ab12" * 10}"': 'key = "[secret]"',
        "Version 2.0": "Version 2.0",
        None: None,
    }
    docs_df = frame(
        "text string, spans int, key_ int", *((text, 1, 2) for text in cases)
    )
    result_df = find_personal_data(docs_df).filter("key_ = 2")
    assert (
        dict(result_df.select("text", redact(col("text"), col("spans"))).collect())
        == cases
    )


def test_handles_empty_input(documents):
    assert find_personal_data(documents([])).collect() == []
