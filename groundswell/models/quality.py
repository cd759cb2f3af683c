"""Read and write the quality metrics stored alongside a model."""

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from groundswell.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

_REPORT_FILENAME = "quality.json"


def write_quality_report(
    spark: SparkSession, model_dir: str, metrics: dict[str, Any]
) -> None:
    log.info("quality of the model in %s: %s", model_dir, metrics)
    HadoopFileSystem(spark, model_dir).create_text(
        _REPORT_FILENAME, json.dumps(metrics)
    )


def read_quality_report(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    return json.loads(HadoopFileSystem(spark, model_dir).read_text(_REPORT_FILENAME))
