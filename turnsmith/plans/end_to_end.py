"""Run stages 1 to 3 as one restartable pipeline, from raw logs to CSV exports."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import schemas, storage
from turnsmith.operators.joins import join_keys
from turnsmith.plans.convert_logs import convert_log_files, convert_log_tree
from turnsmith.plans.curate_chats import (
    EXPORTS,
    CurationSettings,
    curate_chat_exports,
    read_sample,
)
from turnsmith.plans.prepare_pairs import PairSettings, prepare_pair_splits
from turnsmith.sources.chat_csv import read_chat_csv
from turnsmith.sources.splits import read_splits
from turnsmith.sources.tables import read_table

UTTERANCES, PAIRS, CURATED = STAGES = ("utterances", "pairs", "curated")

logger = logging.getLogger(__name__)


def logs_to_chat_exports(
    spark: SparkSession,
    logs_path: str,
    output_dir: str,
    pair_settings: PairSettings = PairSettings(),
    curation: CurationSettings = CurationSettings(),
    packed: bool = False,
) -> DataFrame:
    """Convert logs, prepare pairs and curate chats, then return every unique pair with an ``exported`` flag.

    ``logs_path`` is a directory tree or, if ``packed``, a Parquet table of log files. On restart, the
    job reuses completed stages and runs the rest. Changing settings reruns the affected stages.
    Changes to the logs are not detected: use a new ``output_dir`` for them.
    """
    storage.require_disjoint_paths(spark, logs_path, output_dir)
    utterances_path, pairs_dir, curated_dir = (
        storage.join_path(output_dir, stage) for stage in STAGES
    )
    runner = _StageRunner(spark, storage.join_path(output_dir, "_stages"))

    def convert() -> bool:
        if not packed:
            return convert_log_tree(spark, logs_path, utterances_path).verified
        files = read_table(spark, logs_path, schemas.LOG_FILES, spread=True)
        return convert_log_files(files, utterances_path).verified

    runner.run(
        UTTERANCES,
        storage.qualify_path(spark, logs_path),
        convert,
        lambda: read_table(spark, utterances_path, schemas.UTTERANCES),
    )
    pairs = runner.run(
        PAIRS,
        pair_settings,
        lambda: prepare_pair_splits(
            spark, utterances_path, pairs_dir, pair_settings
        ).verified,
        lambda: read_splits(spark, pairs_dir, splits=schemas.SPLITS),
    )
    runner.run(
        CURATED,
        curation,
        lambda: curate_chat_exports(spark, pairs_dir, curated_dir, curation).verified,
        lambda: read_chat_csv(spark, storage.join_path(curated_dir, EXPORTS)),
    )
    exported_pairs = read_sample(spark, curated_dir).select(
        "dialogue_id",
        F.explode("line_nos").alias("line_no"),
        F.lit(True).alias("exported"),
    )
    return join_keys(pairs, exported_pairs, ["dialogue_id", "line_no"], "left").fillna(
        False, ["exported"]
    )


class _StageRunner:
    """Runs stages in order and writes a completion marker for each one.

    A marker is invalidated before its stage starts and written only after the output is verified. Its
    fingerprint includes the upstream stage's run ID, so rerunning a stage also reruns all downstream stages.
    """

    def __init__(self, spark: SparkSession, marker_dir: str) -> None:
        self._spark = spark
        self._folder = marker_dir
        self._upstream_run = ""

    def run(
        self,
        name: str,
        settings: object,
        write_output: Callable[[], bool],
        read_output: Callable[[], DataFrame],
    ) -> DataFrame:
        """Run the stage if needed and return its output. ``write_output`` returns whether verification passed."""
        marker_path = storage.join_path(self._folder, f"{name}.json")
        fingerprint = hashlib.sha256(
            f"{self._upstream_run} {settings!r}".encode()
        ).hexdigest()
        marker = self._load(marker_path)
        if marker.get("made_from") == fingerprint and marker[
            "n_rows"
        ] == _count_if_present(read_output):
            logger.info("Reusing the finished stage %s", name)
        else:
            storage.write_text(self._spark, marker_path, "{}")
            if not write_output():
                raise RuntimeError(
                    f"The output of stage {name} does not read back in full"
                )
            marker = {
                "made_from": fingerprint,
                "run": uuid.uuid4().hex,
                "n_rows": read_output().count(),
            }
            storage.write_text(self._spark, marker_path, json.dumps(marker))
        self._upstream_run = marker["run"]
        return read_output()

    def _load(self, path: str) -> dict:
        if not storage.exists(self._spark, path):
            return {}
        try:
            return json.loads(storage.read_text(self._spark, path))
        except json.JSONDecodeError:
            return {}


def _count_if_present(read_output: Callable[[], DataFrame]) -> int | None:
    try:
        return read_output().count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
