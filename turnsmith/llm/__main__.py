"""Apply one corpus operator, with its default settings, to a Parquet table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from turnsmith import storage
from turnsmith.llm.chat_format import format_conversations
from turnsmith.llm.exact_dedup import drop_exact_duplicates
from turnsmith.llm.html_extraction import extract_articles
from turnsmith.llm.line_dedup import remove_repeated_lines
from turnsmith.llm.lm_scoring import score_documents
from turnsmith.llm.mixing import mix_sources
from turnsmith.llm.packing import assemble_sequences, pack_documents
from turnsmith.llm.quality import drop_low_quality
from turnsmith.llm.secret_scan import redact_secrets
from turnsmith.llm.simhash import drop_near_duplicates
from turnsmith.scratch import scratch_scope
from turnsmith.session import build_session

OPERATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "extract": extract_articles,
    "quality": drop_low_quality,
    "exact-dedup": drop_exact_duplicates,
    "near-dedup": drop_near_duplicates,
    "line-dedup": remove_repeated_lines,
    "redact": redact_secrets,
    "score": score_documents,
    "mix": mix_sources,
    "pack": lambda docs: assemble_sequences(pack_documents(docs)),
    "format-chats": format_conversations,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator and write its result to a new Parquet table."""
    parser = argparse.ArgumentParser(prog="turnsmith.llm", description=__doc__)
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument("input", help="table of pages, documents or conversations")
    parser.add_argument("output", help="a path that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"turnsmith {args.operator}"
    )
    storage.require_disjoint_paths(spark, args.input, args.output)
    with scratch_scope(spark):
        OPERATORS[args.operator](spark.read.parquet(args.input)).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
