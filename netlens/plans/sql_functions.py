"""The library's functions for Spark SQL users.

Scalar functions are SQL user-defined functions (``CREATE TEMPORARY FUNCTION
... RETURN <expression>``): Spark puts their bodies into the calling query, so
they run like built-ins.  Table functions (``RETURNS TABLE``) are queries over
the session's views: ``subnet(cidr, len)`` for ``LATERAL`` use,
``supernetting(table, key, key, prefix)`` and ``distance_bands(host)``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from netlens.functions import prefix_bits as bits
from netlens.functions.inet import _V4_RE
from netlens.operators import similarity
from netlens.operators.reconcile import RELATION_WEIGHTS

_V4_PREFIX_RE = _V4_RE[:-1] + r"(/([0-9]|[12][0-9]|3[0-2]))?$"

SCALAR_SQL = [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION is_v4_prefix(t STRING) RETURNS BOOLEAN
RETURN coalesce(trim(t) RLIKE '{_V4_PREFIX_RE}', false)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION v4_masklen(t STRING) RETURNS INT
RETURN CASE WHEN is_v4_prefix(t) THEN coalesce(CAST(split(trim(t), '/')[1] AS INT), 32) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION v4_long(t STRING) RETURNS BIGINT
RETURN CASE WHEN is_v4_prefix(t) THEN
  (CAST(split(split(trim(t), '/')[0], '[.]')[0] AS BIGINT) << 24)
  + (CAST(split(split(trim(t), '/')[0], '[.]')[1] AS BIGINT) << 16)
  + (CAST(split(split(trim(t), '/')[0], '[.]')[2] AS BIGINT) << 8)
  + CAST(split(split(trim(t), '/')[0], '[.]')[3] AS BIGINT) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION v4_text(v BIGINT) RETURNS STRING
RETURN concat_ws('.', (v >> 24) & 255, (v >> 16) & 255, (v >> 8) & 255, v & 255)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION v4_first(t STRING) RETURNS STRING
RETURN v4_text(v4_long(t) & ~((1L << (32 - v4_masklen(t))) - 1))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION v4_last(t STRING) RETURNS STRING
RETURN v4_text(v4_long(t) | ((1L << (32 - v4_masklen(t))) - 1))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION slash16(t STRING) RETURNS STRING
RETURN v4_text(v4_long(t) & ~65535L) || '/16'""",
    """CREATE OR REPLACE TEMPORARY FUNCTION octet_block_sizes(n INT) RETURNS ARRAY<INT>
RETURN CASE WHEN n = 0 THEN sequence(1, 7)
            WHEN n BETWEEN 1 AND 255 THEN filter(sequence(0, 7), e -> ((256 - n) >> e) & 1 = 1) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION octet_diff(first STRING, last STRING) RETURNS ARRAY<ARRAY<INT>>
RETURN transform(sequence(1, 4), p -> array(
  CAST(split(first, '[.]')[p - 1] AS INT), CAST(split(last, '[.]')[p - 1] AS INT), p,
  CAST(split(last, '[.]')[p - 1] AS INT) - CAST(split(first, '[.]')[p - 1] AS INT)))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION profile_distance(
  ports_a ARRAY<BIGINT>, feats_a ARRAY<ARRAY<DOUBLE>>, ports_b ARRAY<BIGINT>, feats_b ARRAY<ARRAY<DOUBLE>>) RETURNS DOUBLE
RETURN sqrt(aggregate(map_values(map_zip_with(
  map_from_arrays(ports_a, feats_a), map_from_arrays(ports_b, feats_b),
  (k, x, y) -> aggregate(zip_with(coalesce(x, array_repeat(0D, 9)), coalesce(y, array_repeat(0D, 9)),
                                  (u, v) -> (u - v) * (u - v)), 0D, (acc, t) -> acc + t))),
  0D, (acc, t) -> acc + t))""",
]

def _by_owner(text: str, schema: str, value: str) -> str:
    """SQL for a map of owner to ``value`` over a JSON list; an owner's last entry counts."""
    entries = f"filter(from_json({text}, 'array<struct<asn:string,{schema}>>'), e -> e.asn IS NOT NULL)"
    return f"""transform(array(array_sort(transform({entries}, (e, i) -> struct(e.asn AS asn, i AS i, {value} AS v)))),
  s -> map_from_entries(transform(
    filter(s, (e, i) -> i = size(s) - 1 OR get(s, i + 1).asn <> e.asn), e -> struct(e.asn, e.v))))[0]"""


_LABEL_WEIGHTS = " ".join(
    f"WHEN '{agrees}_{relation}' THEN {sign * weight}"
    for relation, weight in RELATION_WEIGHTS.items()
    for agrees, sign in (("true", 1), ("false", -1))
)

# The owner vote over JSON ballots [{"asn": a, "votes": {label: n}}] and source
# counts [{"asn": a, "count_dbname": n}].  An unknown label makes its owner's sum NULL.
VOTE_SQL = [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION owner_vote_sums(ballots STRING) RETURNS MAP<STRING, BIGINT>
RETURN {_by_owner("ballots", "votes:map<string,bigint>", f"""aggregate(
    map_entries(e.votes), 0L, (a, x) -> a + (CASE x.key {_LABEL_WEIGHTS} END) * x.value)""")}""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION owner_source_counts(counts STRING) RETURNS MAP<STRING, BIGINT>
RETURN {_by_owner("counts", "count_dbname:bigint", "e.count_dbname")}""",
    """CREATE OR REPLACE TEMPORARY FUNCTION best_owner(sums MAP<STRING, BIGINT>, sources MAP<STRING, BIGINT>) RETURNS STRING
RETURN CASE WHEN NOT exists(map_values(sums), v -> v IS NULL) THEN
  transform(
    array(transform(filter(map_entries(sums), e -> map_contains_key(sources, e.key)),
                    e -> struct(-(sources[e.key] + abs(e.value)) AS score, e.key AS asn))),
    c -> CASE WHEN array_min(c).asn = '-' AND size(sources) > 1 THEN array_min(filter(c, x -> x.asn <> '-')).asn
              ELSE array_min(c).asn END)[0] END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION elect_owner(ballots STRING, counts STRING) RETURNS STRING
RETURN CASE WHEN try_parse_json(ballots) IS NOT NULL AND try_parse_json(counts) IS NOT NULL
            THEN best_owner(owner_vote_sums(ballots), owner_source_counts(counts)) END""",
]

TABLE_SQL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION subnet(cidr STRING, target INT) RETURNS TABLE (child STRING)
RETURN SELECT CASE WHEN v4_masklen(cidr) >= target THEN trim(cidr)
                   ELSE v4_text(v4_long(cidr) + i * (1L << (32 - target))) || '/' || target END AS child
FROM (SELECT explode(sequence(block << 12, least((block + 1) << 12, n) - 1)) AS i
      FROM (SELECT explode(sequence(0L, (n - 1) >> 12)) AS block, n
            FROM (SELECT 1L << greatest(target - coalesce(TRY_CAST(split(trim(cidr), '/')[1] AS INT), 32), 0) AS n)))
WHERE is_v4_prefix(cidr)""",
]


def _texts_of(ranges: str) -> str:
    blocks = f"flatten(transform({ranges}, r -> {bits.covering('r.s', 'r.e')}))"
    return f"transform({blocks}, b -> {bits.text('b')})"


def _parsed(cidrs: str) -> str:
    return f"array_distinct(transform({cidrs}, t -> {bits.parse('t')}))"


def _left_of(universe: str) -> str:
    return bits.let(bits.islands(_parsed("coalesce(cidrs, array())")), lambda i: _texts_of(bits.gaps(universe, i)))


# Malformed and NULL members of the arrays are left out; so are those of another family than the universe's.
ARRAY_SQL = [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION inet_merge(cidrs ARRAY<STRING>) RETURNS ARRAY<STRING>
COMMENT 'the fewest prefixes that cover the same addresses, in order'
RETURN {bits.let(bits.islands(_parsed("cidrs")), _texts_of)}""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION inet_exclude(universe STRING, cidrs ARRAY<STRING>) RETURNS ARRAY<STRING>
COMMENT 'the addresses of a prefix that no prefix of the array covers, as the fewest prefixes in order'
RETURN {bits.let(bits.parse("universe"), lambda u: f"CASE WHEN {u} IS NOT NULL THEN {_left_of(u)} END")}""",
]

# Family and leading address bits of a slice.
SLICE_BITS = 1 + 16

# Ranges that touch or overlap are joined per owner: first within slices of the
# address space, so that a large owner is spread over many tasks, then across them.
SUPERNETTING_SQL = f"""CREATE OR REPLACE TEMPORARY FUNCTION supernetting(source STRING, asn_column STRING, name_column STRING, prefix_column STRING)
RETURNS TABLE (asn STRING, organization_name STRING, network STRING)
RETURN
WITH listed AS (LISTINGS),
prefixes AS (SELECT DISTINCT asn, name, {bits.parse("prefix")} AS p FROM listed),
ranges AS (SELECT asn, name, {bits.first("p")} AS s, {bits.last("p")} AS e FROM prefixes WHERE p IS NOT NULL),
seen AS (
  SELECT *, max(e) OVER (PARTITION BY asn, name, left(s, {SLICE_BITS}) ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM ranges),
numbered AS (
  SELECT *, count_if(top IS NULL OR s > top AND s <> {bits.after("top")})
    OVER (PARTITION BY asn, name, left(s, {SLICE_BITS}) ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM seen),
joined AS (SELECT asn, name, min(s) AS s, max(e) AS e FROM numbered GROUP BY asn, name, left(s, {SLICE_BITS}), n),
seen_all AS (
  SELECT *, max(e) OVER (PARTITION BY asn, name, left(s, 1) ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM joined),
numbered_all AS (
  SELECT *, count_if(top IS NULL OR s > top AND s <> {bits.after("top")})
    OVER (PARTITION BY asn, name, left(s, 1) ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM seen_all),
islands AS (SELECT asn, name, min(s) AS s, max(e) AS e FROM numbered_all GROUP BY asn, name, left(s, 1), n),
blocks AS (SELECT asn, name, explode({bits.covering("s", "e")}) AS p FROM islands)
SELECT asn, name, {bits.text("p")} FROM blocks"""

_SQUARES = "aggregate({a}, 0D, (t, x) -> t + x * x)"
_APART = "aggregate(zip_with(p.features, s.features, (x, y) -> (x - y) * (x - y)), 0D, (t, x) -> t + x)"

# Distances are cut into cells of twice the band's width.  After an empty cell a
# new class starts in any case, so only runs of filled cells are walked in order.
# The walk keeps the classes' first distances only, in short parts, since
# appending to an array copies it.  A class ends in the cell of its start or the
# next one, so all hosts find theirs by cell.
_STARTS = "struct<start:double,part:array<double>,parts:array<array<double>>>"
_CELL = "CASE WHEN step > 0 THEN CAST(floor({d} / (2 * step)) AS BIGINT) ELSE 0L END"
DISTANCE_BANDS_SQL = f"""CREATE OR REPLACE TEMPORARY FUNCTION distance_bands(seed STRING)
RETURNS TABLE (ips STRING, distances DOUBLE, class INT)
RETURN
WITH own AS (SELECT port, features, {_SQUARES.format(a="features")} AS norm FROM standard_port_profiles WHERE ip = seed),
total AS (SELECT coalesce(sum(norm), 0D) AS norm, count(*) AS ports FROM own),
sums AS (
  SELECT p.ip, sum(CASE WHEN s.port IS NULL THEN {_SQUARES.format(a="p.features")} ELSE {_APART} END) AS apart,
         coalesce(sum(s.norm), 0D) AS shared, count(s.port) AS ports
  FROM standard_port_profiles p LEFT JOIN own s ON p.port = s.port GROUP BY p.ip),
hosts AS (
  SELECT ip, round(CASE WHEN ip = seed THEN 0D
    ELSE sqrt(apart + CASE WHEN sums.ports = total.ports THEN 0D ELSE greatest(total.norm - shared, 0D) END) END, 9) AS d
  FROM sums CROSS JOIN total),
width AS (SELECT max(d) / count(*) AS step FROM hosts),
placed AS (SELECT ip, d, step, {_CELL.format(d="d")} AS cell FROM hosts CROSS JOIN width),
cells AS (SELECT DISTINCT d, step, cell FROM placed),
cell_counts AS (SELECT cell div 4096 AS block, count(DISTINCT cell) AS n FROM cells GROUP BY cell div 4096),
cells_before AS (SELECT block, coalesce(sum(n) OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS n FROM cell_counts),
runs AS (
  SELECT d, step, cell - b.n - dense_rank() OVER (PARTITION BY cell div 4096 ORDER BY cell) AS run
  FROM cells JOIN cells_before b ON cell div 4096 = b.block),
listed AS (SELECT min(step) AS step, array_sort(collect_list(d)) AS ds FROM runs GROUP BY run),
walked AS (
  SELECT step, explode(aggregate(ds, CAST(struct(NULL, array(), array()) AS {_STARTS}),
    (a, x) -> CASE WHEN x <= a.start + step THEN a ELSE struct(
      x AS start,
      CASE WHEN size(a.part) < 128 THEN array_append(a.part, x) ELSE array(x) END AS part,
      CASE WHEN size(a.part) < 128 THEN a.parts ELSE array_append(a.parts, a.part) END AS parts) END,
    a -> flatten(array_append(a.parts, a.part)))) AS start
  FROM listed),
starts AS (SELECT DISTINCT start, {_CELL.format(d="start")} AS cell FROM walked),
start_counts AS (SELECT cell div 4096 AS block, count(*) AS n FROM starts GROUP BY cell div 4096),
starts_before AS (SELECT block, coalesce(sum(n) OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS n FROM start_counts),
numbered AS (
  SELECT start, cell, CAST(b.n + row_number() OVER (PARTITION BY cell div 4096 ORDER BY start) AS INT) AS class
  FROM starts JOIN starts_before b ON cell div 4096 = b.block),
classes AS (SELECT start, class, explode(array(cell, cell + 1)) AS cell FROM numbered)
SELECT ip, d, class FROM placed JOIN classes USING (cell) WHERE d >= start AND d <= start + step"""


def register_scalar_functions(spark: SparkSession) -> None:
    """Make the value-returning functions callable from ``spark.sql``."""
    for stmt in [*SCALAR_SQL, *ARRAY_SQL, *VOTE_SQL]:
        spark.sql(stmt)


def _name(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A text as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _listings(spark: SparkSession) -> str:
    """Every table of the session with its owner and prefix columns chosen by name.

    The names are constants in a call, so only the named table is read, and
    only the named columns of it.
    """
    tables = [t.name for t in spark.catalog.listTables()]
    branches = []
    for table in tables:
        plain = [f.name for f in spark.table(_name(table)).schema if not hasattr(f.dataType, "elementType") and not hasattr(f.dataType, "fields")]
        whens = " ".join(f"WHEN {literal(c)} THEN CAST({_name(c)} AS STRING)" for c in plain)
        picked = ", ".join(
            f"CASE {arg} {whens} ELSE raise_error('no column ' || {arg}) END AS {out}"
            for arg, out in (("asn_column", "asn"), ("name_column", "name"), ("prefix_column", "prefix"))
        )
        branches.append(f"SELECT {picked} FROM {_name(table)} WHERE source = {literal(table)}")
    known = ", ".join(map(literal, tables)) or "''"
    missing = f"SELECT '' AS asn, '' AS name, raise_error('no table ' || source) AS prefix WHERE source NOT IN ({known})"
    return "\nUNION ALL ".join([*branches, missing])


def register_supernetting(spark: SparkSession) -> None:
    """Make ``supernetting(table, key, key, prefix)`` merge the prefixes of any table per owner.

    All arguments are names, as texts.  An owner is a pair of key values, as
    text; NULL is an owner of its own.  It knows the tables and views that the
    session has when this is called; call it again after adding some.
    """
    spark.sql(SUPERNETTING_SQL.replace("LISTINGS", _listings(spark)))


def register_distance_bands(spark: SparkSession, port_stats: str = "port_stats") -> None:
    """Make ``distance_bands(host)`` class all hosts of a view by the distance of their port profiles from one host.

    A host without a profile counts as one without ports.
    """
    standard = similarity.standard_profiles(spark.table(port_stats))
    standard.select("ip", "port", similarity.feature_vector().alias("features")).createOrReplaceTempView("standard_port_profiles")
    spark.sql(DISTANCE_BANDS_SQL)


def register_table_functions(spark: SparkSession) -> None:
    """Make ``subnet(cidr, len)`` usable as a (lateral) table function, and ``supernetting`` over the session's tables."""
    register_scalar_functions(spark)
    for stmt in TABLE_SQL:
        spark.sql(stmt)
    register_supernetting(spark)


def register_table_views(spark: SparkSession, tables_dir: str) -> None:
    """Offer the whole-table jobs as views: supernetting, distance_band, profile_groups."""
    from netlens.jobs import prefixes, profiles

    prefixes.supernet_by_owner(spark, tables_dir).createOrReplaceTempView("supernetting")
    profiles.distance_bands(spark, tables_dir).createOrReplaceTempView("distance_band")
    profiles.port_profile_groups(spark, tables_dir).createOrReplaceTempView("profile_groups")
