"""Graph analytics over a co-appearance adjacency file and a hero name table.

Inputs: ``hero_links`` (line_id, line), where a line is a head hero id followed
by the ids it appears with, and ``hero_names`` (hero_id, hero_name), a lookup
table of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import split_blanks, trim_blanks
from tessera.functions.udfs import broadcast_udf, register_udf
from tessera.operators.joins import cogroup, fits, left_join, lookup, subtract_by_key
from tessera.session import scratch_path
from tessera.sources.tables import load

LINKS = "hero_links"
NAMES = "hero_names"


def parse_adjacency(links: DataFrame) -> DataFrame:
    """(line_id, hero_id, degree) per line: the head id and the number of further
    tokens, after trimming and splitting on runs of blanks.  Lines whose head is
    not an integer are dropped."""
    tokens = split_blanks("line")
    return (links.select("line_id", tokens.alias("_t"))
            .select("line_id", F.get("_t", 0).try_cast("bigint").alias("hero_id"),
                    (F.size("_t") - 1).cast("long").alias("degree"))
            .filter(F.col("hero_id").isNotNull()))


def hero_degrees(links: DataFrame) -> DataFrame:
    """Degree per head hero, summed over every line it heads."""
    return parse_adjacency(links).groupBy("hero_id").agg(F.sum("degree").alias("degree"))


def hero_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_degrees(load(spark, data_dir, LINKS))


HERO_DEGREES_SQL = r"""
WITH t AS (SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
           FROM hero_links)
SELECT CAST(tok[1] AS BIGINT) AS hero_id, sum(len(tok) - 1) AS degree FROM t GROUP BY 1
"""


def most_connected_hero(links: DataFrame, names: DataFrame) -> DataFrame:
    """The head hero with the largest degree (ties: smallest id) and its name.  A
    top-1 over the degree table (no full sort), then a left join: the answer stays
    a distributed table and never passes through the driver."""
    top = hero_degrees(links).orderBy(F.col("degree").desc(), F.col("hero_id").asc()).limit(1)
    return top.join(names, "hero_id", "left").select("hero_id", "hero_name", "degree")


def most_connected_hero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_connected_hero(load(spark, data_dir, LINKS), load(spark, data_dir, NAMES))


MOST_CONNECTED_HERO_SQL = r"""
WITH t AS (SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
           FROM hero_links),
d AS (SELECT CAST(tok[1] AS BIGINT) AS hero_id, sum(len(tok) - 1) AS degree FROM t GROUP BY 1),
top AS (SELECT * FROM d ORDER BY degree DESC, hero_id LIMIT 1)
SELECT top.hero_id, n.hero_name, top.degree FROM top LEFT JOIN hero_names n ON n.hero_id = top.hero_id
"""


def least_connected_heroes(links: DataFrame, names: DataFrame, degree: int = 1) -> DataFrame:
    """Named heroes whose degree equals ``degree``."""
    d = hero_degrees(links).filter(F.col("degree") == degree)
    return d.join(names, "hero_id").select("hero_id", "hero_name", "degree")


def least_connected_heroes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return least_connected_heroes(load(spark, data_dir, LINKS), load(spark, data_dir, NAMES))


LEAST_CONNECTED_HEROES_SQL = r"""
WITH t AS (SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
           FROM hero_links),
d AS (SELECT CAST(tok[1] AS BIGINT) AS hero_id, sum(len(tok) - 1) AS degree FROM t GROUP BY 1)
SELECT d.hero_id, n.hero_name, d.degree FROM d JOIN hero_names n ON n.hero_id = d.hero_id
WHERE d.degree = 1
"""


def hero_cogroup(names: DataFrame, links: DataFrame) -> DataFrame:
    """Per hero id found on either side: its names and the ids of the lines it
    heads, each side an empty array when absent."""
    heads = parse_adjacency(links).select("hero_id", "line_id")
    return cogroup(names, heads, "hero_id", "hero_name", "line_id",
                   left_name="names", right_name="line_ids")


def hero_cogroup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_cogroup(load(spark, data_dir, NAMES), load(spark, data_dir, LINKS))


HERO_COGROUP_SQL = r"""
WITH t AS (SELECT line_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
           FROM hero_links),
h AS (SELECT CAST(tok[1] AS BIGINT) AS hero_id, list_sort(list(line_id)) AS line_ids FROM t GROUP BY 1),
n AS (SELECT hero_id, list_sort(list(hero_name)) AS names FROM hero_names GROUP BY 1)
SELECT coalesce(n.hero_id, h.hero_id) AS hero_id,
       coalesce(n.names, []::VARCHAR[]) AS names,
       coalesce(h.line_ids, []::BIGINT[]) AS line_ids
FROM n FULL OUTER JOIN h ON n.hero_id = h.hero_id
"""


def hero_name_list(names: DataFrame) -> DataFrame:
    """Every hero name of the (bounded) name table as one sorted array."""
    return names.agg(F.sort_array(F.collect_list("hero_name")).alias("names")).select(
        "names", F.size("names").cast("long").alias("n_names"))


def hero_name_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_name_list(load(spark, data_dir, NAMES))


HERO_NAME_LIST_SQL = """
SELECT list_sort(list(hero_name)) AS names, count(hero_name) AS n_names FROM hero_names
"""


def hero_name_parts(names: DataFrame) -> DataFrame:
    """Primary name and alias: wrapping double quotes removed, split at the first
    "/", both parts trimmed."""
    unquoted = F.regexp_replace("hero_name", r'^"+(.*?)"+$', "$1")
    u = F.col("_u")
    slash = F.instr(u, "/")
    primary = F.when(slash > 0, F.substring_index(u, "/", 1)).otherwise(u)
    alias = F.when(slash > 0, F.expr("substr(_u, instr(_u, '/') + 1)"))
    return (names.select("hero_id", unquoted.alias("_u"))
            .select("hero_id", trim_blanks(primary).alias("primary_name"),
                    trim_blanks(alias).alias("alias")))


def hero_name_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_name_parts(load(spark, data_dir, NAMES))


HERO_NAME_PARTS_SQL = r"""
WITH u AS (SELECT hero_id, regexp_replace(hero_name, '^"+(.*?)"+$', '\1') AS u FROM hero_names)
SELECT hero_id,
  regexp_replace(CASE WHEN strpos(u, '/') > 0 THEN split_part(u, '/', 1) ELSE u END, '^\s+|\s+$', '', 'g') AS primary_name,
  regexp_replace(CASE WHEN strpos(u, '/') > 0 THEN substr(u, strpos(u, '/') + 1) END, '^\s+|\s+$', '', 'g') AS alias
FROM u
"""


def hero_link_pairs(links: DataFrame) -> DataFrame:
    """The edge list behind the degree jobs: one row per (head hero, neighbour)
    listed in the adjacency lines, with how many times the link is listed.  The
    sum of ``links`` per head equals its degree."""
    tokens = split_blanks("line")
    edges = (links.select(F.get(tokens, 0).try_cast("bigint").alias("hero_id"),
                          F.posexplode(tokens).alias("_pos", "_tok"))
             .filter((F.col("_pos") > 0) & F.col("hero_id").isNotNull())
             .select("hero_id", F.col("_tok").try_cast("bigint").alias("neighbour_id")))
    return edges.groupBy("hero_id", "neighbour_id").agg(F.count(F.lit(1)).alias("links"))


def hero_link_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_link_pairs(load(spark, data_dir, LINKS))


HERO_LINK_PAIRS_SQL = r"""
WITH t AS (SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
           FROM hero_links),
e AS (SELECT TRY_CAST(tok[1] AS BIGINT) AS hero_id, TRY_CAST(unnest(tok[2:]) AS BIGINT) AS neighbour_id FROM t)
SELECT hero_id, neighbour_id, count(*) AS links FROM e WHERE hero_id IS NOT NULL GROUP BY 1, 2
"""


def name_or_number(names: dict[int, str], hero_id: int) -> str:
    """The name of a hero, or its id as text where the lookup lacks it."""
    return names.get(hero_id, str(hero_id))


def register_hero_names(names: DataFrame, fn: Callable[[dict[int, str], int], str] = name_or_number,
                        function: str = "hero_names_of") -> None:
    """Make ``fn`` callable from SQL as ``function(ids)``, which turns an array of hero ids into
    an array of texts.  ``fn`` gets the shared lookup and one id."""
    spark = names.sparkSession
    shared_names = {r.hero_id: r.hero_name for r in names.select("hero_id", "hero_name").collect()}
    register_udf(spark, function, broadcast_udf(
        spark, lambda shared, ids: None if ids is None else [fn(shared, i) for i in ids], shared_names, "array<string>"))


def named_hero_links(links: DataFrame, names: DataFrame, fn: Callable[[dict[int, str], int], str] = name_or_number,
                     max_names: int = 1_000_000) -> DataFrame:
    """The adjacency lines with every hero id replaced by what ``fn`` makes of it: the head's name
    and the neighbours' names in line order.  Lines without an id give no row.

    Every worker gets one copy of the lookup, and each line is handed over once.  A name table of
    more than ``max_names`` rows is not shared but split: each part is a lookup of its own for the
    ids that belong to it."""
    ids = F.transform(split_blanks("line"), lambda token: token.try_cast("bigint"))
    lines = links.select("line_id", ids.alias("ids")).filter(F.get("ids", 0).isNotNull())
    if fits(names, max_names):
        register_hero_names(names, fn)
        named = lines.withColumn("names", F.expr("hero_names_of(ids)"))
    else:
        places = lines.select("line_id", F.posexplode("ids").alias("place", "hero_id"))
        known = lookup(places.select("hero_id").distinct(), names, "hero_id", "hero_name")
        one_by_one = F.udf(lambda hero_id, name: fn({} if name is None else {hero_id: name}, hero_id), "string", useArrow=True)
        known = known.select("hero_id", one_by_one("hero_id", "hero_name").alias("name"))
        named = left_join(places, known, "hero_id").groupBy("line_id").agg(
            F.sort_array(F.collect_list(F.struct("place", "hero_id", "name"))).alias("all"))
        named = named.select("line_id", F.col("all.hero_id").alias("ids"), F.col("all.name").alias("names"))
    return named.select("line_id", F.get("ids", 0).alias("hero_id"), F.get("names", 0).alias("hero_name"),
                        F.slice("names", 2, F.greatest(F.size("names") - 1, F.lit(0))).alias("neighbours"))


def named_hero_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_hero_links(load(spark, data_dir, LINKS), load(spark, data_dir, NAMES))


NAMED_HERO_LINKS_SQL = r"""
WITH t AS (SELECT line_id, unnest(tok) AS id, generate_subscripts(tok, 1) AS place FROM (
  SELECT line_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok FROM hero_links
  WHERE regexp_matches(line, '\S'))),
n AS (SELECT t.*, coalesce(hero_name, id) AS name FROM t LEFT JOIN hero_names ON hero_id = CAST(id AS BIGINT))
SELECT line_id, CAST(first(id ORDER BY place) AS BIGINT) AS hero_id, first(name ORDER BY place) AS hero_name,
  list(name ORDER BY place)[2:] AS neighbours
FROM n GROUP BY line_id
"""


def hero_separation(links: DataFrame, names: DataFrame, hero_id: int | None = None) -> DataFrame:
    """How many co-appearance links lie between a hero (by default the most connected one) and
    every hero that can be reached from it.  Links hold in both directions.

    Breadth first: each step joins the heroes found last with the links and keeps those not found
    before.  Every step's finds are stored as a partition of one table, so a step reads what the
    earlier ones wrote and never repeats them.  There are as many steps as the farthest hero is
    links away."""
    spark = links.sparkSession
    pairs = hero_link_pairs(links).filter("neighbour_id is not null and hero_id <> neighbour_id")
    folder = scratch_path(spark, "hero_separation")
    both = pairs.select("hero_id", "neighbour_id").union(pairs.select("neighbour_id", "hero_id")).distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.schema(both.schema).parquet(f"{folder}/links")
    found = (most_connected_hero(links, names).select("hero_id") if hero_id is None
             else spark.createDataFrame([(hero_id,)], "hero_id bigint"))
    steps = 0
    while True:
        found.write.parquet(f"{folder}/found/steps={steps}")
        reached = spark.read.schema("hero_id bigint, steps int").parquet(f"{folder}/found")
        last = reached.filter(F.col("steps") == steps).select("hero_id")
        if last.isEmpty():
            break
        found = subtract_by_key(both.join(last, "hero_id").select(F.col("neighbour_id").alias("hero_id")).distinct(),
                                reached, "hero_id")
        steps += 1
    return lookup(reached, names, "hero_id", "hero_name").select("hero_id", "hero_name", "steps")


def hero_separation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_separation(load(spark, data_dir, LINKS), load(spark, data_dir, NAMES))


HERO_SEPARATION_SQL = r"""
WITH RECURSIVE t AS (SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
                     FROM hero_links WHERE regexp_matches(line, '\S')),
e AS (SELECT CAST(tok[1] AS BIGINT) AS a, CAST(unnest(tok[2:]) AS BIGINT) AS b FROM t),
both_ways AS (SELECT DISTINCT a, b FROM (SELECT a, b FROM e UNION ALL SELECT b, a FROM e)),
start AS (SELECT CAST(tok[1] AS BIGINT) AS hero_id FROM t GROUP BY 1 ORDER BY sum(len(tok) - 1) DESC, 1 LIMIT 1),
walk AS (SELECT hero_id, 0 AS steps FROM start
         UNION SELECT b, steps + 1 FROM walk JOIN both_ways ON a = hero_id WHERE steps < 12)
SELECT w.hero_id, any_value(hero_name) AS hero_name, min(steps) AS steps
FROM walk w LEFT JOIN hero_names n ON n.hero_id = w.hero_id GROUP BY w.hero_id
"""
