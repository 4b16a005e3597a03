"""Per-station audit of the analysis stages.

Each stage is ``ok``, ``failed``, ``skipped`` (a stage it needs did not
succeed) or ``not_run`` (the station could not be read at all). A failure
never removes results of earlier or sibling stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hyetos.settings import STAGE_NEEDS, STAGES

# Error class reported for a failed stage.
ERROR_CLASS = {
    "read": "SchemaError",
    "descriptive": "ValueError",
    "ams": "InsufficientDataError",
    "gev": "FitError",
    "design_storm": "PrecipError",
    "runoff": "PrecipError",
}


def stage_flags(
    stations: DataFrame,
    readable: DataFrame,
    descriptive_ok: DataFrame,
    ams_ok: DataFrame,
    gev_ok: DataFrame,
    storm_ok: DataFrame,
    runoff_ok: DataFrame,
) -> DataFrame:
    """One row per station with a success flag per stage (idf and scaling never fail)."""
    out = stations
    for name, df in (
        ("read", readable),
        ("descriptive", descriptive_ok),
        ("ams", ams_ok),
        ("gev", gev_ok),
        ("design_storm", storm_ok),
        ("runoff", runoff_ok),
    ):
        out = out.join(df.select("station_id", F.lit(True).alias(f"ok_{name}")), "station_id", "left")
    return out.select(
        "station_id",
        *[F.coalesce(F.col(f"ok_{s}"), F.lit(False)).alias(f"ok_{s}") for s in ("read", "descriptive", "ams", "gev", "design_storm", "runoff")],
        F.lit(True).alias("ok_idf"),
        F.lit(True).alias("ok_scaling"),
    )


def _statuses() -> dict[str, Column]:
    status: dict[str, Column] = {}
    for stage in STAGES:
        need = STAGE_NEEDS[stage]
        own = F.when(F.col(f"ok_{stage}"), "ok").otherwise("failed")
        if need is None:
            status[stage] = own
        elif need == "read":
            status[stage] = F.when(status["read"] != "ok", "not_run").otherwise(own)
        else:
            status[stage] = (
                F.when(status["read"] != "ok", "not_run").when(status[need] != "ok", "skipped").otherwise(own)
            )
    return status


def stage_status(flags: DataFrame) -> DataFrame:
    st = _statuses()
    structs = [F.struct(F.lit(s).alias("stage"), st[s].alias("status"), F.lit(i).alias("order")) for i, s in enumerate(STAGES)]
    return flags.select("station_id", F.explode(F.array(*structs)).alias("s")).select(
        "station_id", F.col("s.stage").alias("stage"), F.col("s.status").alias("status")
    )


def stage_lists(flags: DataFrame) -> DataFrame:
    """Per station: stages ok, and failed or skipped stages ('read' first), in run order."""
    st = _statuses()
    analysis = STAGES[1:]
    ok_list = F.filter(F.array(*[F.when(st[s] == "ok", F.lit(s)) for s in analysis]), lambda x: x.isNotNull())
    bad = [F.when(st["read"] == "failed", F.lit("read"))] + [
        F.when(st[s].isin("failed", "skipped"), F.lit(s)) for s in analysis
    ]
    bad_list = F.filter(F.array(*bad), lambda x: x.isNotNull())
    return flags.select("station_id", ok_list.alias("stages"), bad_list.alias("failed_stages"))


def station_errors(status: DataFrame, reasons: DataFrame) -> DataFrame:
    """Failed and skipped stages with an error class and a message.

    ``reasons`` holds optional (station_id, stage, message) texts; a generic
    message is used where none is given.
    """
    bad = status.where(F.col("status").isin("failed", "skipped"))
    cls = F.when(F.col("status") == "skipped", "SkippedError")
    for stage, name in ERROR_CLASS.items():
        cls = cls.when(F.col("stage") == stage, name)
    joined = bad.join(reasons, ["station_id", "stage"], "left")
    default = F.when(
        F.col("status") == "skipped", F.concat(F.lit("skipped: a stage that "), F.col("stage"), F.lit(" needs did not succeed"))
    ).otherwise(F.concat(F.col("stage"), F.lit(" failed")))
    return joined.select(
        "station_id",
        "stage",
        F.coalesce(F.col("error_class"), cls).alias("error_class"),
        F.coalesce(F.col("message"), default).alias("message"),
    )
