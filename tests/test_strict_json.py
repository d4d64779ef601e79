import json
import random

import pytest

from shelflens.functions.feedback import FEEDBACK_TYPE
from shelflens.functions.strict_json import parse_json_strict
from shelflens.sizing import create_local_df
from shelflens.sources import schemas
from tests import awkward
from tests.support import to_sorted_rows

DOCUMENTS = {
    "line": (
        FEEDBACK_TYPE,
        {
            "nmId": 17,
            "mark": [4.5],
            "photos": [{"a": None}],
            "text": 'да "нет"',
            "answer": "",
        },
    ),
    "page": (f"ARRAY<{schemas.PRODUCT}>", awkward.EDGE_CASE_PRODUCTS),
}
FRAGMENTS = [
    *"{}[], ",
    ',"x":1',
    ',"answer":"hi"',
    ',"value":[{"id":2}]',
    '],"x":[',
    ',"reached_end":true',
    "null",
]


def is_valid_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_field_type_mismatch_is_not_treated_as_malformed_json(spark):
    df = create_local_df(spark, [('[{"id": 1, "pics": "many"}]',)], "text STRING")
    assert df.select(
        parse_json_strict("text", "ARRAY<STRUCT<id: INT, pics: INT>>")
    ).first()[0] == [(1, None)]


@pytest.mark.parametrize(("data_type", "document"), DOCUMENTS.values(), ids=DOCUMENTS)
def test_rejects_malformed_json(spark, data_type, document):
    # Fuzz a synthetic document: truncate it, delete, replace or insert a character,
    # or append or insert JSON fragments.
    serialized = json.dumps(document, ensure_ascii=False, separators=",:")
    rng = random.Random(14)
    variants = {serialized[:offset] for offset in range(len(serialized))}
    for _ in range(20_000):
        offset = rng.randrange(len(serialized) + 1)
        variants.add(
            serialized[:offset]
            + rng.choice(["", *"{}[],:\"'\\0x\t"])
            + serialized[offset + rng.randrange(2) :]
        )
        fragments = "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 4)))
        variants |= {
            serialized + fragments,
            serialized[:offset] + fragments + serialized[offset:],
        }
    valid_texts = sorted(
        text
        for text in variants
        if is_valid_json(text) and json.loads(text) == document
    )
    malformed_texts = [text for text in variants if not is_valid_json(text)]

    df = create_local_df(
        spark, [(text,) for text in [*valid_texts, *malformed_texts]], "text STRING"
    ).repartition(8)
    assert to_sorted_rows(
        df.filter(parse_json_strict("text", data_type).isNotNull())
    ) == [(text,) for text in valid_texts]
