"""The commands, chained as a user would chain them. The texts and the token here are made up for the tests."""

import pytest

from tests.llm.corpora import create_documents_df
from turnsmith.llm.__main__ import OPERATORS, main


def test_chained_commands_produce_packed_sequences(spark, tmp_path):
    rows = [
        (1, "the token=made-up-one"),
        (2, "the  token=made-up-two"),
        (3, "another text"),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/0")
    for step, operator in enumerate(["redact", "exact-dedup", "pack"]):
        main([operator, f"{tmp_path}/{step}", f"{tmp_path}/{step + 1}"])
    assert [row.doc_ids for row in spark.read.parquet(f"{tmp_path}/3").collect()] == [
        [1, 3]
    ]


@pytest.mark.parametrize("operator", OPERATORS)
def test_operators_tolerate_invalid_utf8(spark, operator):
    # Deliberately inject invalid UTF-8 bytes.
    text_expr = (
        "concat(array_join(sequence(1, 60), ' '), string(unhex('FF20C3')), ' end', id)"
    )
    id_exprs = [f"id AS {name}" for name in ("doc_id", "page_id", "conv_id", "turn")]
    label_exprs = [f"'user' AS {name}" for name in ("lang", "source", "role", "url")]
    df = spark.range(2).selectExpr(
        *id_exprs, *label_exprs, f"{text_expr} AS text", f"{text_expr} AS html"
    )
    assert OPERATORS[operator](df).selectExpr("hash(*)").collect()
