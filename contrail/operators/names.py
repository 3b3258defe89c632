"""Similar airline names, found without comparing every pair.

Two names with a similarity of at least the limit share one of their rarest
parts: with the parts in one fixed order, it is among the first few of both.
Only names that meet in such a part are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.dimensions import NULL_MARKER

NAME_SIMILARITY = 0.6
PART_LENGTH = 3


def name_parts(name: Column) -> Column:
    """Distinct runs of three characters of a name, without regard to the case of A-Z and to repeated spaces."""
    plain = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    plain = F.regexp_replace(F.regexp_replace(plain, " +", " "), "^ | $", "")
    last = F.greatest(F.length(plain) - (PART_LENGTH - 1), F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(plain, at, F.lit(PART_LENGTH)))
    return F.when(plain != "", F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def airline_name_matches(lines: DataFrame, limit: float = NAME_SIMILARITY) -> DataFrame:
    """Pairs of different names with at least the similarity, and the ICAO codes that both have had."""
    code = F.col("airline_icao_code")
    known = F.when((code != "") & (code != NULL_MARKER), code)
    names = lines.groupBy("airline_name").agg(F.collect_set(known).alias("codes"))
    names = names.select(F.col("airline_name").alias("name"), "codes", name_parts(F.col("airline_name")).alias("parts")).checkpoint()
    parts = names.select("name", F.explode("parts").alias("part"))
    rarity = parts.groupBy("part").agg(F.count(F.lit(1)).alias("names"))
    # The first parts, by rarity, of which similar names share at least one.
    ordered = F.array_sort(F.collect_list(F.struct("names", "part")))
    taken = F.size("ordered") - F.ceil(F.size("ordered") * F.lit(limit) - 1e-9) + 1
    keys = parts.join(rarity, "part").groupBy("name").agg(ordered.alias("ordered"))
    keys = keys.select("name", F.size("ordered").alias("size"), F.explode(F.slice("ordered", F.lit(1), taken.cast("int"))["part"]).alias("part"))
    other = keys.select(F.col("name").alias("name_b"), F.col("size").alias("size_b"), "part")
    near = (F.col("size") >= F.col("size_b") * limit - 1e-9) & (F.col("size_b") >= F.col("size") * limit - 1e-9)
    pairs = keys.join(other, "part").where((F.col("name") < F.col("name_b")) & near).select(F.col("name").alias("name_a"), "name_b").distinct()
    pairs = pairs.join(names.toDF("name_a", "codes_a", "parts_a"), "name_a").join(names.toDF("name_b", "codes_b", "parts_b"), "name_b")
    similarity = F.size(F.array_intersect("parts_a", "parts_b")) / F.size(F.array_union("parts_a", "parts_b"))
    return pairs.select(
        "name_a", "name_b", similarity.alias("similarity"), F.array_sort(F.array_intersect("codes_a", "codes_b")).alias("shared_codes")
    ).where(F.col("similarity") >= limit)


# Reference SQL (DuckDB): every pair of names compared.
AIRLINE_NAME_MATCHES_SQL = r"""
WITH s AS (SELECT DISTINCT airline_name AS name, trim(regexp_replace(translate(airline_name,
             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' ') AS plain FROM airline_line_versions),
n AS (SELECT name, CASE WHEN plain = '' THEN [] WHEN length(plain) < 3 THEN [plain]
        ELSE list_distinct([substring(plain, CAST(i AS BIGINT), 3) FOR i IN range(1, length(plain) - 1)]) END AS parts FROM s),
p AS (SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.parts, b.parts)) AS common, len(a.parts) + len(b.parts) AS total
      FROM n a JOIN n b ON a.name < b.name),
c AS (SELECT DISTINCT airline_name AS name, airline_icao_code AS code FROM airline_line_versions
      WHERE airline_icao_code <> '' AND airline_icao_code <> '\N')
SELECT name_a, name_b, common / (total - common) AS similarity,
  coalesce((SELECT list(x.code ORDER BY x.code) FROM c x JOIN c y ON x.code = y.code WHERE x.name = name_a AND y.name = name_b), []) AS shared_codes
FROM p WHERE total > common AND common / (total - common) >= 0.6
"""
