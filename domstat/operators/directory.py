"""Questions that join buildings with the company and region directories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domstat.functions import period_label, period_of
from domstat.functions.places import is_point
from domstat.operators.reports import top_groups


def top_service_companies(clean: DataFrame, companies: DataFrame, k: int = 10) -> DataFrame:
    """The k companies serving the most buildings, with their directory names.

    The top k ids are found first; only those k rows are then joined with
    the directory, so the broadcast side is bounded by k whatever the size
    of either table.
    """
    top = top_groups(clean, "communal_service_id", k)
    names = companies.select(F.col("company_id").alias("communal_service_id"), "company_name")
    return (
        F.broadcast(top)
        .join(names, "communal_service_id", "left")
        .select("communal_service_id", "company_name", "count")
        .orderBy(F.desc("count"), F.asc("communal_service_id"))
    )


def orphan_service_ids(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """Service ids of buildings that match no company, with building counts.

    Buildings are counted per id before the anti-join, so the join sees
    one row per distinct id instead of one per building.
    """
    per_id = clean.groupBy("communal_service_id").agg(F.count(F.lit(1)).alias("n_buildings"))
    known = companies.select(F.col("company_id").alias("communal_service_id"))
    return per_id.join(known, "communal_service_id", "left_anti")


def alias_map(regions: DataFrame) -> DataFrame:
    """Spelling variant -> canonical name, for variants listed by exactly one region."""
    listed = regions.select("region_id", "region_name", F.explode_outer("aliases").alias("alias")).where(
        F.col("alias").isNotNull()
    )
    return (
        listed.groupBy("alias")
        .agg(F.count_distinct("region_id").alias("_n"), F.min("region_name").alias("canonical_name"))
        .select("alias", F.when(F.col("_n") == 1, F.col("canonical_name")).alias("canonical_name"))
    )


def region_name_variants(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Raw region spellings that are not canonical, mapped through the aliases."""
    per_text = raw.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))
    canonical = regions.select(F.col("region_name").alias("region"))
    variants = per_text.join(canonical, "region", "left_anti")
    aliases = alias_map(regions).withColumnRenamed("alias", "region")
    return variants.join(aliases, "region", "left").select("region", "canonical_name", "n_rows")


def canonical_region(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows with ``region`` replaced by its canonical name where one is known.

    A region counts as canonical when it equals a ``region_name``; a
    variant is mapped when exactly one region lists it; anything else stays.
    The lookup table has one row per known spelling.
    """
    names = regions.select(F.col("region_name").alias("_text"), F.col("region_name").alias("_canon"))
    variants = alias_map(regions).where(F.col("canonical_name").isNotNull()).select(
        F.col("alias").alias("_text"), F.col("canonical_name").alias("_canon")
    )
    lookup = (
        names.unionByName(variants)
        .groupBy("_text")
        # a canonical name wins over an alias spelled the same way
        .agg(F.max(F.struct(F.col("_text") == F.col("_canon"), F.col("_canon"))).alias("_m"))
        .select("_text", F.col("_m._canon").alias("_canon"))
    )
    joined = clean.join(lookup, clean["region"] == lookup["_text"], "left")
    return joined.withColumn("region", F.coalesce(F.col("_canon"), F.col("region"))).drop("_text", "_canon")


def normalized_top_regions(clean: DataFrame, regions: DataFrame, k: int = 10) -> DataFrame:
    """The k regions with the most buildings after mapping spelling variants."""
    return top_groups(canonical_region(clean.select("region"), regions), "region", k)


def service_company_regions(clean: DataFrame, companies: DataFrame, regions: DataFrame) -> DataFrame:
    """Buildings per management company and region, and whether the company is registered elsewhere.

    Regions of buildings and companies are compared by canonical name.
    ``outside_registered`` is NULL for ids without a company.
    """
    served = canonical_region(clean.select("communal_service_id", "region"), regions)
    per_region = served.groupBy("communal_service_id", "region").agg(F.count(F.lit(1)).alias("n_buildings"))
    registered = canonical_region(companies.select("company_id", "region"), regions).select(
        F.col("company_id").alias("communal_service_id"), F.col("region").alias("registered_region")
    )
    return per_region.join(registered, "communal_service_id", "left").select(
        "communal_service_id",
        "region",
        "n_buildings",
        "registered_region",
        (F.col("region") != F.col("registered_region")).alias("outside_registered"),
    )


def closed_company_buildings(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """Buildings per region whose management company is closed.

    Buildings are counted per company and region first, so a company that
    serves very many buildings brings few rows to the join.
    """
    counts = clean.groupBy("communal_service_id", "region").agg(F.count(F.lit(1)).alias("n"))
    closed = companies.where(F.col("closed_on").isNotNull()).select(F.col("company_id").alias("communal_service_id"))
    served = counts.join(closed, "communal_service_id", "left_semi")
    return served.groupBy("region").agg(F.sum("n").alias("n_buildings"))


def region_districts(regions: DataFrame) -> DataFrame:
    """The district of every region that exactly one directory row names."""
    named = regions.groupBy(F.col("region_name").alias("region")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("district").alias("district")
    )
    return named.where("_n = 1").select("region", "district")


def latest_surveys(surveys: DataFrame) -> DataFrame:
    """The position that each house's latest usable survey measured, and its date."""
    usable = surveys.where(is_point(F.col("latitude"), F.col("longitude")))
    latest = usable.groupBy("house_id").agg(F.max(F.struct("surveyed_on", "survey_id", "latitude", "longitude")).alias("m"))
    return latest.select(
        "house_id",
        F.col("m.latitude").alias("survey_latitude"),
        F.col("m.longitude").alias("survey_longitude"),
        F.col("m.surveyed_on").alias("surveyed_on"),
    )


def reporting_rows(buildings: DataFrame, regions: DataFrame, companies: DataFrame, surveys: DataFrame) -> DataFrame:
    """Every row of ``buildings`` with what the directories and surveys say of it.

    Each lookup has one row for a key, so rows are neither lost nor multiplied.
    """
    names = companies.select(F.col("company_id").alias("communal_service_id"), "company_name")
    return (
        canonical_region(buildings, regions)
        .join(region_districts(regions), "region", "left")
        .join(names, "communal_service_id", "left")
        .join(latest_surveys(surveys), "house_id", "left")
        .withColumn("period_str", period_label(period_of(F.col("maintenance_year"))))
        .select(*buildings.columns, "district", "company_name", "period_str", "survey_latitude", "survey_longitude", "surveyed_on")
    )


def floor_area_per_resident(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Floor area per resident of the country, each federal district and each region.

    Areas that are zero, negative or infinite are left out.  A region's district
    is NULL unless exactly one directory row names it.
    """
    usable = clean.where((F.col("square") > 0) & (F.col("square") < float("inf")))
    sums = [F.sum(c).alias(c) for c in ("n_buildings", "total_square", "residents")]
    per_region = (
        canonical_region(usable.select("region", "square", "population"), regions)
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("n_buildings"),
            F.sum("square").alias("total_square"),
            F.sum("population").alias("residents"),
        )
    )
    placed = per_region.join(region_districts(regions), "region", "left")
    none = F.lit(None).cast("string")
    levels = (
        placed.select(F.lit("region").alias("level"), "district", "region", "n_buildings", "total_square", "residents")
        .unionByName(placed.groupBy("district").agg(*sums).withColumns({"level": F.lit("district"), "region": none}))
        .unionByName(
            placed.groupBy(F.lit("total").alias("level")).agg(*sums).withColumns({"district": none, "region": none})
        )
    )
    return levels.withColumn("square_per_resident", F.try_divide("total_square", "residents"))


def _over_clean(body: str) -> str:
    from domstat.operators.cleaning import PARSED_RECORDS_SQL

    return "WITH " + PARSED_RECORDS_SQL + ", " + body


# DuckDB SQL stating the directory joins over views of the input tables.
TOP_SERVICE_COMPANIES_SQL = _over_clean(
    "t AS (SELECT communal_service_id, count(*)::BIGINT AS count FROM clean GROUP BY 1 "
    "ORDER BY count DESC, communal_service_id LIMIT 10) "
    "SELECT t.communal_service_id, s.company_name, t.count FROM t "
    "LEFT JOIN service_companies s ON s.company_id = t.communal_service_id "
    "ORDER BY t.count DESC, t.communal_service_id"
)
ORPHAN_SERVICE_IDS_SQL = _over_clean(
    "t AS (SELECT communal_service_id, count(*)::BIGINT AS n_buildings FROM clean GROUP BY 1) "
    "SELECT * FROM t WHERE communal_service_id NOT IN (SELECT company_id FROM service_companies)"
)
_ALIASES_SQL = (
    "aliases AS (SELECT alias, CASE WHEN count(DISTINCT region_id) = 1 THEN min(region_name) END AS canonical_name "
    "FROM (SELECT region_id, region_name, unnest(aliases) AS alias FROM region_directory) "
    "WHERE alias IS NOT NULL GROUP BY alias)"
)
REGION_NAME_VARIANTS_SQL = (
    "WITH "
    + _ALIASES_SQL
    + ", t AS (SELECT region, count(*)::BIGINT AS n_rows FROM house_records WHERE region IS NOT NULL GROUP BY 1) "
    "SELECT t.region, a.canonical_name, t.n_rows FROM t LEFT JOIN aliases a ON a.alias = t.region "
    "WHERE t.region NOT IN (SELECT region_name FROM region_directory)"
)
NORMALIZED_TOP_REGIONS_SQL = _over_clean(
    _ALIASES_SQL
    + ", m AS (SELECT CASE WHEN c.region IN (SELECT region_name FROM region_directory) THEN c.region "
    "ELSE coalesce(a.canonical_name, c.region) END AS region FROM clean c LEFT JOIN aliases a ON a.alias = c.region) "
    "SELECT region, count(*)::BIGINT AS count FROM m GROUP BY region ORDER BY count DESC, region LIMIT 10"
)
CANONICAL_NAMES_SQL = (
    _ALIASES_SQL
    + ", names AS (SELECT region_name AS text, region_name AS name FROM region_directory "
    "UNION SELECT alias, canonical_name FROM aliases WHERE canonical_name IS NOT NULL "
    "AND alias NOT IN (SELECT region_name FROM region_directory))"
)
SERVICE_COMPANY_REGIONS_SQL = _over_clean(
    CANONICAL_NAMES_SQL
    + ", b AS (SELECT communal_service_id, coalesce(name, region) AS region, count(*)::BIGINT AS n_buildings "
    "FROM clean LEFT JOIN names ON text = region GROUP BY 1, 2), "
    "s AS (SELECT company_id, coalesce(name, region) AS registered_region "
    "FROM service_companies LEFT JOIN names ON text = region) "
    "SELECT communal_service_id, region, n_buildings, registered_region, region <> registered_region "
    "AS outside_registered FROM b LEFT JOIN s ON company_id = communal_service_id"
)
CLOSED_COMPANY_BUILDINGS_SQL = _over_clean(
    "closed AS (SELECT company_id FROM service_companies WHERE closed_on IS NOT NULL) "
    "SELECT region, count(*)::BIGINT AS n_buildings FROM clean "
    "WHERE communal_service_id IN (SELECT company_id FROM closed) GROUP BY region"
)
FLOOR_AREA_PER_RESIDENT_SQL = _over_clean(
    CANONICAL_NAMES_SQL
    + ", d AS (SELECT region_name, min(district) AS district FROM region_directory "
    "GROUP BY 1 HAVING count(*) = 1), "
    "b AS (SELECT district, coalesce(name, region) AS region, square, population FROM clean "
    "LEFT JOIN names ON text = region LEFT JOIN d ON region_name = coalesce(name, region) "
    "WHERE square > 0 AND square < 'Infinity'::DOUBLE), "
    "l AS (SELECT 'region' AS level, * FROM b UNION ALL SELECT 'district', district, NULL, square, population FROM b "
    "UNION ALL SELECT 'total', NULL, NULL, square, population FROM b) "
    "SELECT level, district, region, count(*)::BIGINT AS n_buildings, sum(square) AS total_square, "
    "sum(population)::BIGINT AS residents, sum(square) / nullif(sum(population), 0) AS square_per_resident "
    "FROM l GROUP BY level, district, region"
)
