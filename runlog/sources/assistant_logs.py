"""Commands in the JSON-lines session logs of coding assistants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _parsed(lines: DataFrame) -> DataFrame:
    """Add the line as a variant, NULL unless it is exactly one JSON object.

    Spark's parser stops at the end of a value, so the line is read as the only item of a list.
    """
    items = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    only = F.try_variant_get(items, "$[1]", "variant").isNull() & F.schema_of_variant(F.try_variant_get(items, "$[0]", "variant")).startswith("OBJECT")
    return lines.withColumn("_v", F.when(only, F.try_variant_get(items, "$[0]", "variant")))


def _text(path: str) -> Column:
    """A field's text; NULL if it is missing or no text."""
    value = F.try_variant_get("_v", path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("_v", path, "string"))


def broken_lines(lines: DataFrame) -> DataFrame:
    """Lines that are no JSON object, once each: file, line_no and line."""
    return _parsed(lines).filter("_v is null").select("file", "line_no", "line").distinct()


def assistant_runs(lines: DataFrame) -> DataFrame:
    """Commands that an assistant ran in a shell, as flat runs in the shape of the incoming feed.

    ``lines`` has file, line_no and line.  A command is a message of type
    ``assistant`` whose content starts with a ``tool_use`` item named ``Bash``.
    The item's id is the run's, the log file is its session, and the folder
    the log lies in tells the project it was started for.  Of several lines with
    one id the first by file and line counts.  Logs don't tell how a command
    ended, so its end is missing.
    """
    item = "$.message.content[0]"
    is_run = (_text("$.type") == "assistant") & (_text(f"{item}.type") == "tool_use") & (_text(f"{item}.name") == "Bash")
    found = (_parsed(lines).filter(is_run)
             .select(F.try_variant_get("_v", f"{item}.id", "string").alias("id"), _text(f"{item}.input.command").alias("cmd"),
                     _text("$.cwd").alias("cwd"), _text("$.timestamp").try_cast("timestamp").alias("timestamp"), "file", "line_no")
             .filter("id is not null and cmd is not null"))
    first = Window.partitionBy("id").orderBy("file", "line_no")
    found = found.withColumn("_n", F.row_number().over(first)).filter("_n = 1")
    none = F.lit(None)
    user = F.regexp_extract("file", "^/(?:home|Users)/([^/]+)/", 1)
    return found.select(
        "id", F.regexp_extract("file", r"([^/]+?)(?:\.jsonl)?$", 1).alias("session_id"), "timestamp", none.cast("bigint").alias("duration_ms"),
        "cwd", "cmd", none.cast("string").alias("executable"), none.cast("string").alias("runner_id"), none.cast("int").alias("exit_code"),
        F.lit("pending").alias("status"), none.cast("string").alias("format_hint"), F.lit("assistant").alias("client_id"),
        none.cast("string").alias("hostname"), F.when(user != "", user).alias("username"), none.cast("string").alias("tag"),
        F.create_map(F.lit("import"), F.to_json(F.struct("file", F.col("line_no").alias("line"),
                                                         F.regexp_extract("file", "/projects/([^/]+)/", 1).alias("project")))).alias("metadata"),
        none.cast("map<string,string>").alias("env"))


def assistant_activity(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per project: an assistant's runs and distinct commands, those that no recorded run of the project has, and its recorded runs.

    Runs without a directory count under the NULL project, which has no recorded runs.
    """
    from runlog.operators.reports import project_name
    from runlog.operators.runs import distinct_attempts
    project = project_name(F.col("cwd")).alias("project")
    tool = runs.select(project, "cmd").groupBy("project", "cmd").agg(F.count(F.lit(1)).alias("n"))
    recorded = distinct_attempts(attempts).select(project, "cmd").groupBy("project", "cmd").agg(F.count(F.lit(1)).alias("recorded"))
    known = tool.join(recorded.withColumn("known", F.lit(1)).drop("recorded"), ["project", "cmd"], "left")
    totals = recorded.groupBy("project").agg(F.sum("recorded").alias("recorded_runs"))
    return (known.groupBy("project").agg(F.sum("n").alias("tool_runs"), F.count(F.lit(1)).alias("tool_commands"),
                                         F.count(F.when(F.col("known").isNull(), 1)).alias("new_commands"))
            .join(totals, "project", "left").withColumn("recorded_runs", F.coalesce("recorded_runs", F.lit(0))))
