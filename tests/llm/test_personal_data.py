# All addresses, numbers and credentials in this file are synthetic test data.

import random
import re
from hashlib import sha256

from tests.llm.corpora import (
    documents,
    make_numbered_docs,
    edge_case_rows,
    uses_python_udf,
)
from tests.support import connect
from txnrisk.llm.jobs import find_personal_data
from txnrisk.llm.personal_data import BootstrapConfig, redact, with_personal_data
from txnrisk.schemas import TEXT, build_schema
from txnrisk.sources.tables import create_local_dataframe

CARD = "4111 1111 1111 1111"
PHONE = "+1 (555) 010-9999"


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits(value)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def brute_force_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redact_texts(spark, texts, *redact_args):
    return [
        row.text
        for row in redact(make_numbered_docs(spark, texts), *redact_args)
        .orderBy("doc_id")
        .collect()
    ]


def test_format_detection_matches_brute_force_on_random_texts(spark):
    rng = random.Random(1)
    parts = [
        *"@..- +(_a7é🙂\n",
        "a@b.co",
        "10.0.255.1",
        "0000000000001",
        "256",
        CARD,
        PHONE,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    annotated_df = with_personal_data(
        make_numbered_docs(spark, texts), BootstrapConfig(iterations=0)
    )
    rows = annotated_df.orderBy("doc_id").select("spans").collect()
    actual = [
        [(span.kind, span.start, span.end) for span in spans if not span.learned]
        for (spans,) in rows
    ]
    assert actual == [
        brute_force_spans(text) for text in texts
    ] and not uses_python_udf(annotated_df)


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    seeds = [f"Please ring +44 20 7946 0{number:03} today" for number in range(100)]
    first_iteration = [f"Please ring 555-01{number:02} today" for number in range(20)]
    new_context = [f"Fax: 555-01{number:02}" for number in range(20)]
    unrelated = [f"Order {number} shipped" for number in range(700_000, 700_030)] + [
        "Order +44 20 7946 0999 shipped"
    ]
    texts = [
        "Please ring 555-0100 today",
        "Fax: (020) 555 0777",
        "Order 700001 shipped",
    ]
    texts += seeds + first_iteration + new_context + unrelated
    assert redact_texts(spark, texts, BootstrapConfig(iterations=1))[:3] == [
        "Please ring [PHONE] today",
        *texts[1:3],
    ]
    assert redact_texts(spark, texts)[:3] == [
        "Please ring [PHONE] today",
        "Fax: [PHONE]",
        texts[2],
    ]


def test_no_pattern_is_learned_from_duplicates_of_one_seed(spark):
    assert (
        redact_texts(spark, ["ring 555-0100", *["ring +44 20 7946 0000"] * 50])[0]
        == "ring 555-0100"
    )


def test_redacts_using_custom_seeds_and_secret_keywords(spark):
    seeds_df = create_local_dataframe(
        spark,
        [(f"MRN-{n:04}", "patient") for n in range(9)],
        build_schema(value=TEXT, kind=TEXT),
    )
    texts = [
        "chart no. ZX-99812 closed",
        'API_KEY = "k3y-made-up"',
        *(f"chart no. MRN-{n:04} open" for n in range(9)),
    ]
    assert redact_texts(spark, texts, BootstrapConfig(), seeds_df)[:2] == [
        "chart no. [PATIENT] closed",
        'API_KEY = "[SECRET]"',
    ]


def test_redacts_entire_secret_values_and_free_form_seeds(spark):
    values = ["Jane Doe", "é(x)", "***"]
    seeds_df = create_local_dataframe(
        spark,
        [(value, "name") for value in values],
        build_schema(value=TEXT, kind=TEXT),
    )
    expected = {
        'password = "correcthorsebattery"': 'password = "[SECRET]"',
        "é🙂 Token: bWFkZS11cA0/a2V5+/x== next": "é🙂 Token: [SECRET] next",
        """{"secret": "made \\" up", 'pwd'  =  'a b'}""": """{"secret": "[SECRET]", 'pwd'  =  '[SECRET]'}""",
        'pwd="unclosed rest': 'pwd="[SECRET] rest',
        'password = "" and a token of thanks': 'password = "" and a token of thanks',
        "Jane Doe, not Jane Does, is é(x) or *** or Jane Doe": "[NAME], not Jane Does, is [NAME] or [NAME] or [NAME]",
    }
    assert redact_texts(spark, expected, BootstrapConfig(), seeds_df) == list(
        expected.values()
    )


def test_redacts_adjacent_identifiers_and_access_keys(spark):
    texts = [
        f"{PHONE} {CARD}",
        f"10.0.0.1 {CARD.replace(' ', '')} 10.0.0.2",
        f"{CARD} 12",
        "key AKIA" + "MADEUP00" * 2,
    ]
    assert redact_texts(spark, texts) == [
        "[PHONE] [CARD]",
        "[IP] [CARD] [IP]",
        "[CARD] 12",
        "key [SECRET]",
    ]


def test_overlapping_spans_are_fully_redacted(spark):
    texts = ["é🙂 me@10.0.0.1.example, é 10.0.0.2", f"{CARD}@x.yz!"]
    assert redact_texts(spark, texts) == ["é🙂 [EMAIL], é [IP]", "[CARD]!"]


def test_handles_edge_case_rows_and_long_repetitive_texts(spark, no_broadcast):
    clean_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a-" * 150_000 + " 1",
        "(" * 300_000 + "1",
    ]
    long_cases = dict(zip(clean_texts, clean_texts)) | {
        "1." * 150_000: "[IP]." * 37_500,
        "x@" + "a." * 100_000 + "a": "[EMAIL]",
        "é a@b.co" * 20_000: "é [EMAIL]" * 20_000,
    }
    docs = documents(spark, [*edge_case_rows("to a@b.co"), *enumerate(long_cases)])
    redacted_df = redact(docs)
    expected = [*edge_case_rows("to [EMAIL]"), *enumerate(long_cases.values())]
    assert redacted_df.dtypes == docs.dtypes
    assert sorted(
        map(tuple, redacted_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected, key=repr)
    assert with_personal_data(docs.limit(0)).count() == 0


def test_job_matches_brute_force(spark, training_dir):
    expected = []
    for doc_id, text in (
        connect(training_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    ):
        spans = brute_force_spans(text or "")
        digest = sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS],
                digest,
            )
        )
    assert (
        sorted(find_personal_data(spark, training_dir).drop("spans").collect())
        == expected
    )
