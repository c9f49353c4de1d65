"""Data quality audits: key uniqueness, referential integrity and changes between deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.functions.json_values import is_json_string, parse_strict_json
from plantlake.functions.measures import or_zero, present, safe_divide, sums
from plantlake.operators.dimensions import MASTER_DIMENSIONS
from plantlake.operators.facts import FACTS
from plantlake.operators.joins import lookup, union_by_name
from plantlake.operators.tallies import literal_table, row_to_string_array
from plantlake.plant import open_plant
from plantlake.schemas import RAW_TABLES
from plantlake.session import run_concurrently, materialize
from plantlake.sources.delivery import Delivery
from plantlake.sources.payloads import Runs, UnpackedPayloads, extract_record_lists


def dim_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys in the dimensions, which cause fact rows to fan out in joins."""
    plant = open_plant(spark, data_dir)
    key_dfs = (
        plant.dimension(name).select(
            F.lit(name).alias("dimension"),
            F.col(dimension.natural_key).alias("natural_key"),
        )
        for name, dimension in MASTER_DIMENSIONS.items()
    )
    counts = (
        union_by_name(*key_dfs)
        .groupBy("dimension", "natural_key")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 1)


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with no matching dimension row, for each foreign key of each fact."""
    plant = open_plant(spark, data_dir)
    run_concurrently(
        spark,
        plant.dimension,
        set().union(*(fact.dimensions for fact in FACTS.values())),
    )

    def count_orphans(name: str) -> DataFrame:
        foreign_keys = FACTS[name].foreign_keys
        derived_keys = [key for key in foreign_keys if key in ("date_sk", "time_sk")]
        lookup_keys = [key for key in foreign_keys if key not in derived_keys]
        counts = {
            "rows": F.count("*"),
            **{key: F.count_if(F.isnull(key)) for key in derived_keys},
        }
        return (
            plant.subtotals(name, lookup_keys, counts)
            .withColumns(
                {key: F.when(F.isnull(key), F.col("rows")) for key in lookup_keys}
            )
            .agg(*sums("rows", *foreign_keys))
            .fillna(0)
            .unpivot("rows", foreign_keys, "key_column", "orphan_rows")
            .withColumn("fact_name", F.lit(name))
        )

    return union_by_name(*map(count_orphans, FACTS)).select(
        "fact_name",
        "key_column",
        F.col("rows").alias("fact_rows"),
        "orphan_rows",
        safe_divide("orphan_rows", "rows").alias("orphan_share"),
    )


def _read_last_two_versions(
    payloads: DataFrame,
) -> tuple[dict[str, list[str]], DataFrame]:
    """Return each declared table's last two version names, oldest first, and their records."""
    versions_by_table: dict[str, list[str]] = {table: [] for table in RAW_TABLES}
    ddl = "table_name string, id bigint, row array<string>, is_new boolean"
    record_dfs = [literal_table(payloads.sparkSession, [], ddl)]
    for responses in Runs(payloads).backwards(first=7):
        pending_tables = [
            table for table in versions_by_table if len(versions_by_table[table]) < 2
        ]
        if not pending_tables:
            break
        unpacked = UnpackedPayloads(responses, only=pending_tables)
        for table, versions in unpacked.versions.items():
            versions_by_table[table] = (versions + versions_by_table[table])[-2:]
            records = unpacked.records(table, versions_by_table[table]).select(
                F.lit(table).alias("table_name"),
                F.col(RAW_TABLES[table].id_column).alias("id"),
                row_to_string_array(RAW_TABLES[table].columns).alias("row"),
                (F.col("version") == versions_by_table[table][-1]).alias("is_new"),
            )
            record_dfs.append(records)
    return versions_by_table, union_by_name(*record_dfs)


def diff_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that were added, removed and changed between each table's last two versions."""
    versions_by_table, records = _read_last_two_versions(
        Delivery(spark, data_dir).payloads()
    )
    pairs = [
        (table, *versions)
        for table, versions in versions_by_table.items()
        if len(versions) == 2
    ]
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    is_unchanged = F.col("same")
    counts = (
        records.filter(present("id"))
        .groupBy("table_name", "id", "row")
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
        .groupBy("table_name", "id")
        .agg(
            F.bool_or(in_old).alias("in_old"),
            F.bool_or(in_new).alias("in_new"),
            F.bool_and(in_old & in_new).alias("same"),
        )
        .groupBy("table_name")
        .agg(
            F.count_if(~in_old).alias("added_ids"),
            F.count_if(~in_new).alias("removed_ids"),
            F.count_if(in_old & in_new & ~is_unchanged).alias("changed_ids"),
            F.count_if(is_unchanged).alias("unchanged_ids"),
        )
    )
    ddl = "table_name string, old_version string, new_version string"
    return literal_table(spark, pairs, ddl).join(counts, "table_name", "left").fillna(0)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every delivered version to detect new, sparse or mistyped fields early."""
    record_lists = extract_record_lists(Delivery(spark, data_dir).payloads())
    version_keys = ["version", "table_name"]
    exploded_fields = F.posexplode_outer(
        parse_strict_json("record", "map<string, variant>")
    )
    field_stats = (
        record_lists.select(*version_keys, F.explode("records").alias("record"))
        .select(*version_keys, exploded_fields.alias("position", "field_name", "value"))
        .groupBy(*version_keys, "field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.is_variant_null("value")).alias("null_values"),
            F.count_if(is_json_string(F.col("value"))).alias("text_values"),
            # Count each record once: at position 0, or at a null position if it has no fields.
            F.count_if(or_zero("position") == 0).alias("first_in"),
        )
    )
    field_stats = materialize(field_stats, "fields")

    def get_previous_version(*keys: str) -> Column:
        return F.lag("version").over(Window.partitionBy(*keys).orderBy("version"))

    version_stats = (
        field_stats.groupBy(version_keys)
        .agg(F.sum("first_in").alias("table_records"))
        .withColumn("table_before", get_previous_version("table_name"))
    )
    named_fields = field_stats.filter(present("field_name"))
    named_fields = named_fields.withColumn(
        "field_before", get_previous_version("table_name", "field_name")
    )
    is_new = ~F.col("field_before").eqNullSafe(F.col("table_before"))
    return lookup(named_fields, version_stats, *version_keys).select(
        *version_keys,
        "field_name",
        "table_records",
        "present",
        "null_values",
        "text_values",
        is_new.alias("is_new"),
    )
