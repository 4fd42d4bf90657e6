"""Role detection for exports too large for one task, by the same rules as for uploads.

An export comes as scanned parts: rows of ``file_id``, ``block``, ``index`` and ``cells``, column by column.
Any number of exports is judged in the same few jobs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import median_exceeds
from adhorizon.functions.roles import (
    DATE_SAMPLE_SIZE,
    MICROS_MEDIAN,
    MIN_DISTINCT_DATES,
    ROLE_RULES,
    Rules,
)
from adhorizon.functions.values import DECIMAL_PATTERN, exact_number, is_day
from adhorizon.operators.uploads import (
    Inspection,
    positive_spend,
    scan_lines,
    with_roles,
)
from adhorizon.runtime import materialise
from adhorizon.schema import MICROS_PER_UNIT

# The amounts in one band differ by less than a thousandth.
BANDS_PER_DOUBLING = 1024
# A block's parts are hashed to this many lanes when looking for a column's first values.
LANES = 64


def _detect_date_columns(parts: DataFrame) -> DataFrame:
    """Whether each column's first values are all days. Each part offers only its own first values.

    The first parts of enough lanes prove how far into the file those values can lie. That limit, one row per
    column, is broadcast, and only the few parts up to it are sorted.
    """
    first = F.slice(F.array_compact("cells"), 1, DATE_SAMPLE_SIZE)
    in_file = Window.partitionBy("file_id", "position").orderBy("block", "index")
    columns = parts.select(
        "file_id",
        "block",
        "index",
        F.posexplode_outer("cells").alias("position", "cells"),
    )
    offered = columns.filter(F.array_max("cells").isNotNull())
    lanes = offered.groupBy(
        "file_id", "position", "block", F.pmod(F.xxhash64("index"), F.lit(LANES))
    )
    limits = (
        lanes.agg(F.min("index").alias("index"))
        .withColumn("turn", F.row_number().over(in_file))
        .filter(F.col("turn") == DATE_SAMPLE_SIZE)
        .select("file_id", "position", F.struct("block", "index").alias("last_part"))
    )
    near = offered.join(F.broadcast(limits), ["file_id", "position"], "left")
    near = near.filter(
        "last_part IS NULL OR struct(block, index) <= last_part"
    ).withColumn("cells", first)
    earliest = near.withColumn("turn", F.row_number().over(in_file)).filter(
        F.col("turn") <= DATE_SAMPLE_SIZE
    )
    values = F.flatten(F.sort_array(F.collect_list(F.struct("turn", "cells")))["cells"])
    starts_with_days = F.forall(F.slice(values, 1, DATE_SAMPLE_SIZE), is_day)
    return earliest.groupBy("file_id", "position").agg(
        starts_with_days.alias("starts_with_days")
    )


def profile_parts(parts: DataFrame) -> DataFrame:
    """Per file, the ``profile`` that ``operators.uploads.with_profile`` would give it as a whole.

    Cells are counted per spelling in every task, so only distinct spellings are shuffled and examined.
    """
    named = F.posexplode(F.arrays_zip("column_names", "cells")).alias(
        "position", "column"
    )
    columns = parts.select("file_id", "block", "index", named).selectExpr(
        "* EXCEPT (column)", "column.column_names AS column_name", "column.cells"
    )
    key = ["file_id", "position", "column_name"]
    value = F.col("value")
    counts = (
        columns.select(*key, F.posexplode_outer("cells").alias("record", "value"))
        .groupBy(*key, value)
        .agg(F.count("record").alias("n_cells"), F.count(value).alias("n_values"))
        .groupBy(
            *key,
            F.when(value.rlike(DECIMAL_PATTERN), exact_number(value)).alias("number"),
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("n_cells", "n_values")),
            F.count(value).alias("n_spellings"),
        )
        .groupBy(*key)
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_spellings").alias("n_spellings"),
            F.count("number").alias("n_numbers"),
            F.expr(
                "sum(n_cells) > 0 AND bool_and(number IS NOT NULL OR n_spellings = 0)"
            ).alias("numeric"),
        )
    )
    column = F.struct(
        "position",
        "column_name",
        F.expr("IF(numeric, 'numeric', 'text')").alias("kind"),
        "n_values",
        F.expr("IF(numeric, n_numbers, n_spellings)").alias("n_distinct"),
        (
            (F.col("n_spellings") >= MIN_DISTINCT_DATES) & F.col("starts_with_days")
        ).alias("is_date"),
    )
    described = counts.join(
        _detect_date_columns(parts), ["file_id", "position"], "left"
    )
    return described.groupBy("file_id").agg(
        F.sort_array(F.collect_list(column)).alias("profile")
    )


def inspect_parts(
    listed: DataFrame, parts: DataFrame, rules: Rules = ROLE_RULES
) -> Inspection:
    """Inspect the ``listed`` files from their ``parts``, which are parsed once and kept in the shared folder.

    What is known about a file is broadcast, one row per file and per block, so the parts are never shuffled.
    """
    scanned = materialise(scan_lines(parts), "csv-parts")
    readable = F.bool_and("readable")
    wholes = scanned.groupBy("file_id").agg(
        readable.alias("readable"),
        F.min("fault").alias("fault"),
        F.when(readable, F.max("column_names")).alias("column_names"),
        F.when(readable, F.sum("n_records")).alias("n_records"),
    )
    profiled = wholes.join(profile_parts(scanned), "file_id", "left").join(
        listed, "file_id"
    )
    profile = F.when(F.col("readable"), F.coalesce("profile", F.array()))
    files = materialise(
        with_roles(profiled.withColumn("profile", profile), rules), "csv-files"
    )

    before = F.sum("n_records").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - F.col("n_records")
    blocks = scanned.groupBy("file_id", "block").agg(
        F.sum("n_records").alias("n_records")
    )
    blocks = blocks.select("file_id", "block", before.alias("first_record"))

    def told(findings: DataFrame) -> DataFrame:
        own = scanned.select("file_id", "block", "index", "cells")
        return own.join(F.broadcast(blocks), ["file_id", "block"]).join(
            F.broadcast(findings), "file_id"
        )

    spend = told(files.select("file_id", "roles")).select(
        "file_id", F.explode(positive_spend()).alias("spend")
    )
    units = spend.groupBy("file_id").agg(
        median_exceeds(F.col("spend"), MICROS_MEDIAN).alias("is_micros")
    )
    files = materialise(
        files.join(units, "file_id", "left").fillna(False, ["is_micros"]), "csv-files"
    )
    return Inspection.of(
        files, told(files).withColumn("first_record", F.expr("first_record + index"))
    )


def with_null_cells(inspection: Inspection) -> DataFrame:
    """The files with ``n_null_cells``, which their profiles imply."""
    nulls = F.expr(
        "aggregate(profile, 0L, (total, column) -> total + n_records - column.n_values)"
    )
    return inspection.files.withColumn("n_null_cells", nulls)


def with_spend_figures(inspection: Inspection) -> DataFrame:
    """The files with ``n_positive``, the exact ``median_positive`` and ``total_spend``.

    Amounts are counted in narrow bands, and only those of the one or two middle bands are put in order.
    """
    spend = inspection.parts.select(
        "file_id", F.explode(positive_spend()).alias("spend")
    )
    band = F.floor(F.log2("spend") * BANDS_PER_DOUBLING).alias("band")
    amounts = materialise(
        spend.groupBy("file_id", band, "spend").count(), "spend-amounts"
    )
    in_file = Window.partitionBy("file_id")
    middle_bands = (
        amounts.groupBy("file_id", "band")
        .agg(F.expr("sum(count) AS size"), F.expr("sum(count * spend) AS total"))
        .withColumn(
            "below", F.sum("size").over(in_file.orderBy("band")) - F.col("size")
        )
        .withColumns(
            {
                "n_positive": F.sum("size").over(in_file),
                "total": F.sum("total").over(in_file),
            }
        )
        .withColumn(
            "middle",
            F.expr("explode(sequence((n_positive - 1) div 2, n_positive div 2))"),
        )
        .filter("middle BETWEEN below AND below + size - 1")
    )
    reached = F.col("below") + F.sum("count").over(
        Window.partitionBy("file_id", "middle").orderBy("spend")
    )
    figures = (
        amounts.join(middle_bands, ["file_id", "band"])
        .withColumn("reached", reached)
        .filter("middle BETWEEN reached - count AND reached - 1")
        .groupBy("file_id", "n_positive", "total")
        .agg(F.avg("spend").alias("median_positive"))
    )
    files = inspection.files.join(figures, "file_id", "left").fillna(
        0, ["n_positive", "total"]
    )
    return files.withColumn(
        "total_spend", F.expr(f"total / IF(is_micros, {MICROS_PER_UNIT}, 1)")
    ).drop("total")
