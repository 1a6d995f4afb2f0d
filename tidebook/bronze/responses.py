"""Extract bars from successful feed responses and classify the failed ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.bronze.runs import REQUEST_KEY
from tidebook.functions.feed_json import bar_count, parse_bars, string_value
from tidebook.functions.rules import first_failed_rule
from tidebook.functions.text import date_prefix, parse_decimal, parse_integer
from tidebook.operators.skew import salted_join
from tidebook.session import materialize

# The body of a failed response is truncated to this length in the log.
MAX_DETAIL_CHARS = 500

_BAR_FIELDS_SCHEMA = "struct<date variant, adjClose string, volume string>"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Label each response with a failure ``reason`` and ``detail``, both null on success."""
    rules = {
        "no_answer": F.expr("http_status IS NULL"),
        "rate_limited": F.expr("http_status = 429"),
        "server_error": F.expr("http_status IN (500, 502, 503, 504)"),
        "other_status": F.expr("http_status != 200"),
        "bad_body": bar_count(F.col("body")).isNull(),
    }
    return responses.withColumn("reason", first_failed_rule(rules)).selectExpr(
        "response_id",
        *REQUEST_KEY,
        "fetched_at",
        "reason",
        f"if(reason IS NULL, NULL, left(body, {MAX_DETAIL_CHARS})) AS detail",
    )


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated failed responses, flagged ``recovered`` if a later retry succeeded."""
    classified = materialize(classify_responses(responses))
    successful = classified.filter("reason IS NULL")
    last_success = successful.groupBy(*REQUEST_KEY).agg(
        F.max("fetched_at").alias("good_at")
    )
    failed = classified.filter("reason IS NOT NULL").distinct()
    return salted_join(
        failed, last_success, REQUEST_KEY, ["response_id"], "left"
    ).selectExpr(
        "response_id",
        "run_id",
        "ticker",
        "reason",
        "detail",
        "coalesce(good_at > fetched_at, false) AS recovered",
    )


def response_bars(responses: DataFrame, keep_text: bool = False) -> DataFrame:
    """Explode successful responses into one row per dated bar, keeping the response metadata.

    ``bar_no`` is the bar's 1-based position and ``partition_date`` is its date string's prefix.
    If ``keep_text`` is set, the ``text`` column holds the bar's full JSON.
    """
    arrays = [parse_bars(F.col("body"), _BAR_FIELDS_SCHEMA).alias("bar")]
    if keep_text:
        arrays.append(F.from_json("body", "array<string>").alias("text"))
    return (
        responses.filter("http_status = 200")
        .select("*", F.posexplode(F.arrays_zip(*arrays)).alias("position", "element"))
        .selectExpr(
            "* EXCEPT (body, position, element)", "position + 1 AS bar_no", "element.*"
        )
        .withColumns(
            {
                "partition_date": date_prefix(string_value(F.col("bar.date"))),
                "adj_close": parse_decimal(F.col("bar.adjClose")),
                "volume": parse_integer(F.col("bar.volume")),
            }
        )
        .filter("partition_date IS NOT NULL")
        .drop("bar")
    )
