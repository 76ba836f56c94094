"""Row access policies: definitions are rows, enforcement is a filter on the scan.

A policy is keyed by (layer, table_name, policy_id) and holds a grantee list
and a SQL boolean predicate over the table's columns. Definitions apply in
``defined_at`` order as create-or-replace; an invalid definition is rejected
and leaves the previous one in force. When a table has policies in force, a
principal sees the rows on which at least one policy listing it evaluates
TRUE (null hides); a table without policies shows every row.

Row security here is a library contract, not a security boundary: anyone
holding the session or the files can read around it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from custodia.session import stored

POLICY_KEY = ["layer", "table_name", "policy_id"]
POLICY_COLUMNS = POLICY_KEY + ["grantee_list", "filter_predicate", "defined_at"]

_SALE_FIELDS = [
    StructField("id_venta", LongType()),
    StructField("fecha", DateType()),
    StructField("region", StringType()),
    StructField("categoria", StringType()),
    StructField("producto", StringType()),
    StructField("cantidad", LongType()),
    StructField("precio_unitario", DecimalType(18, 2)),
    StructField("descuento_pct", LongType()),
    StructField("vendedor", StringType()),
]
FACT_SCHEMA = StructType(_SALE_FIELDS + [
    StructField("total", DecimalType(18, 2)),
    StructField("_procesado_at", TimestampType()),
])
STAGING_SCHEMA = StructType(_SALE_FIELDS + [
    StructField("_archivo", StringType()),
    StructField("_cargado_at", TimestampType()),
])
# Columns each warehouse table exposes to policy predicates.
TABLE_SCHEMAS = {"fact_ventas": FACT_SCHEMA, "stg_ventas": STAGING_SCHEMA}
FACT_TABLE = ("dw_core", "fact_ventas")
ALL_ROWS = "\u0000all"
#: Most distinct values of a set of columns that are judged once and broadcast: a few MB.
INDEXED_VALUES = 100_000
#: Predicates that share one column of bits.
MASK_BITS = 62
#: Predicates that Spark resolves in one plan.
JUDGED_AT_ONCE = 32
#: Predicates that are counted in one plan over the rows.
COUNTED_AT_ONCE = 992

# Rejection reasons, in the order they are checked.
REASONS = ["missing_table", "no_grantees", "parse_error", "unknown_column", "not_boolean"]


@dataclass(frozen=True)
class Policy:
    policy_id: str
    filter_predicate: str


@contextmanager
def _expected_analysis_errors() -> Iterator[None]:
    """Rejected predicates are an expected outcome here; keep PySpark from logging each as an error."""
    loggers = [PySparkLogger.getLogger(n) for n in ("SQLQueryContextLogger", "DataFrameQueryContextLogger")]
    saved = [lg.disabled for lg in loggers]
    for lg in loggers:
        lg.disabled = True
    try:
        yield
    finally:
        for lg, was in zip(loggers, saved):
            lg.disabled = was


def _balanced(parts: list[Column], combine: Callable[[Column, Column], Column]) -> Column:
    """``parts`` combined pairwise, so that thousands of them nest a dozen levels deep and not thousands."""
    while len(parts) > 1:
        parts = [combine(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def _check_predicates(spark: SparkSession, table: str, predicates: list[str]) -> dict[str, str | None]:
    """Reason each predicate is rejected for ``table`` (None when valid).

    Spark's own parser and analyzer judge the text. Each predicate is parsed by itself; those that
    parse are resolved in batches against an empty relation with the table's columns. A batch that
    fails is halved, so the cost follows the number of predicates and of bad ones.
    """
    schema = TABLE_SCHEMAS.get(table, StructType([]))
    empty = spark.createDataFrame([], schema)
    other = spark.range(0).select(F.lit(1).alias("_other"))
    parser = spark._jsparkSession.sessionState().sqlParser()
    parsed: dict[str, Column] = {}

    def judge(batch: list[str]) -> dict[str, str | None]:
        fields = empty.select(*[parsed[t].alias(f"p{i}") for i, t in enumerate(batch)]).schema.fields
        out = {t: (None if isinstance(f.dataType, BooleanType) else "not_boolean") for t, f in zip(batch, fields)}
        boolean = [t for t in batch if out[t] is None]
        if boolean:
            # A row filter must depend on its row alone. Join conditions refuse aggregates,
            # windows and anything that changes from call to call.
            empty.join(other, _balanced([parsed[t] for t in boolean], Column.__and__)).schema
        for t in boolean:
            if re.search(r"\bselect\b", re.sub(r"'(?:[^']|'')*'", "", t), re.IGNORECASE):
                out[t] = "not_boolean"
        return out

    def narrow(batch: list[str]) -> dict[str, str | None]:
        """Halve a batch that fails until each bad predicate stands alone."""
        try:
            return judge(batch)
        except AnalysisException as err:
            if len(batch) == 1:
                return {batch[0]: _reason(err)}
        half = len(batch) // 2
        return narrow(batch[:half]) | narrow(batch[half:])

    verdicts: dict[str, str | None] = {}
    with _expected_analysis_errors():
        for text in predicates:
            try:
                for form in (text, f"({text})"):  # in parentheses nothing may follow the expression, such as an alias
                    parser.parseExpression(_column_quotes(form))
                parsed[text] = predicate(text)
            except AnalysisException as err:
                verdicts[text] = _reason(err)
        texts = list(parsed)
        for at in range(0, len(texts), JUDGED_AT_ONCE):
            verdicts |= narrow(texts[at : at + JUDGED_AT_ONCE])
    return verdicts


def _reason(err: AnalysisException) -> str:
    if isinstance(err, ParseException):
        return "parse_error"
    condition = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    if "UNRESOLVED_COLUMN" in condition or "UNRESOLVED_COLUMN" in str(err)[:200]:
        return "unknown_column"
    return "not_boolean"


def judge_definitions(definitions: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct policy definitions with ``reason`` (null when the definition is valid).

    Table existence and grantee lists are checked with joins and column
    expressions; the predicate check runs once per distinct (table, predicate)
    text on the driver, because parsing SQL is the Spark driver's job.
    """
    spark = definitions.sparkSession
    distinct = definitions.select(*POLICY_COLUMNS).distinct()
    tables = objects.where(F.col("kind") == "table").select(
        "layer", F.col("object").alias("table_name")).distinct().withColumn("_table", F.lit(True))
    staged = distinct.join(tables, ["layer", "table_name"], "left")
    early = (
        F.when(F.col("_table").isNull(), "missing_table")
        .when(F.col("grantee_list").isNull() | (F.size("grantee_list") == 0), "no_grantees")
    )
    staged = staged.withColumn("_early", early).drop("_table")
    texts = (
        staged.where(F.col("_early").isNull())
        .select("table_name", "filter_predicate").distinct().collect()
    )
    by_table: dict[str, list[str]] = {}
    for row in texts:
        by_table.setdefault(row.table_name, []).append(row.filter_predicate)
    verdicts = []
    for table, preds in by_table.items():
        for text, reason in _check_predicates(spark, table, sorted(preds)).items():
            verdicts.append((table, text, reason))
    judged = spark.createDataFrame(verdicts, "table_name string, filter_predicate string, _late string")
    out = staged.join(judged, ["table_name", "filter_predicate"], "left")
    return out.select(*POLICY_COLUMNS, F.coalesce("_early", "_late").alias("reason"))


def rejected_definitions(definitions: DataFrame, objects: DataFrame) -> DataFrame:
    """Definitions that are rejected, with the first reason that applies."""
    judged = judge_definitions(definitions, objects)
    return judged.where(F.col("reason").isNotNull()).select(
        "layer", "table_name", "policy_id", "defined_at", "filter_predicate", "reason")


def _winners(valid: DataFrame) -> DataFrame:
    """At each instant, the definition of a key that takes effect: the last by predicate text."""
    return valid.groupBy(*POLICY_KEY, "defined_at").agg(
        F.max(F.struct("filter_predicate", "grantee_list")).alias("_w")
    ).select(*POLICY_KEY, "defined_at", F.col("_w.filter_predicate").alias("filter_predicate"),
             F.col("_w.grantee_list").alias("grantee_list"))


def policies_in_force(definitions: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per policy key with a valid definition: the definition in force.

    Applying the same definitions again changes nothing, since the result is
    a ``max`` over valid definitions per key.
    """
    valid = judge_definitions(definitions, objects).where(F.col("reason").isNull())
    latest = valid.groupBy(*POLICY_KEY).agg(
        F.max(F.struct("defined_at", "filter_predicate", "grantee_list")).alias("_w"))
    return latest.select(
        *POLICY_KEY, F.col("_w.grantee_list").alias("grantee_list"),
        F.col("_w.filter_predicate").alias("filter_predicate"), F.col("_w.defined_at").alias("defined_at"))


def policy_history(definitions: DataFrame, objects: DataFrame) -> DataFrame:
    """Each definition that took effect, with the span it was in force."""
    from pyspark.sql import Window

    effective = _winners(judge_definitions(definitions, objects).where(F.col("reason").isNull()))
    nxt = F.lead("defined_at").over(Window.partitionBy(*POLICY_KEY).orderBy("defined_at"))
    return effective.select(
        *POLICY_KEY, F.col("defined_at").alias("desde"), nxt.alias("hasta"), "filter_predicate", "grantee_list")


def on_table(in_force: DataFrame, layer: str, table: str) -> DataFrame:
    return in_force.where((F.col("layer") == layer) & (F.col("table_name") == table))


def policy_listing(in_force: DataFrame, layer: str, table: str) -> DataFrame:
    """Policies in force on one table with their predicate and grantees joined by ', '."""
    return on_table(in_force, layer, table).select(
        "policy_id", "filter_predicate", F.array_join("grantee_list", ", ").alias("aplica_a"))


def effective_policies(in_force: DataFrame) -> DataFrame:
    """Per (principal, layer, table): the policies in force that list the principal."""
    pairs = in_force.select(
        F.explode("grantee_list").alias("principal"), "layer", "table_name", "policy_id", "filter_predicate"
    ).where(F.col("principal").isNotNull()).distinct()
    grouped = pairs.groupBy("principal", "layer", "table_name").agg(
        F.sort_array(F.collect_list(F.struct("policy_id", "filter_predicate"))).alias("_p"))
    return grouped.select(
        "principal", "layer", "table_name",
        F.transform("_p", lambda x: x["policy_id"]).alias("policy_ids"),
        F.transform("_p", lambda x: x["filter_predicate"]).alias("predicates"),
    )


def grantee_pairs(in_force_on_table: DataFrame) -> DataFrame:
    """(policy_id, principal) for every grantee of every policy in force on one table."""
    return in_force_on_table.select("policy_id", F.explode("grantee_list").alias("principal")) \
        .where(F.col("principal").isNotNull()).distinct()


def load_policies(in_force_on_table: DataFrame) -> list[Policy]:
    """Policies in force on one table, brought to the driver to build row filters.

    Their grantees stay in Spark, see :func:`grantee_pairs`.
    """
    rows = in_force_on_table.select("policy_id", "filter_predicate").collect()
    return sorted((Policy(r.policy_id, r.filter_predicate) for r in rows), key=lambda p: p.policy_id)


def _column_quotes(text: str) -> str:
    """Standard SQL as Spark reads it: names in backquotes instead of double quotes."""
    return re.sub(r"""('(?:[^']|'')*')|"((?:[^"]|"")*)\"""",
                  lambda m: m[1] or "`" + m[2].replace('""', '"').replace("`", "``") + "`", text)


def predicate(text: str) -> Column:
    """A policy's predicate, read as standard SQL: double quotes enclose a column name."""
    return F.expr(_column_quotes(text))


def principal_filter(policies: list[Policy]) -> Column:
    """Row filter for a principal: the OR of the ``policies`` that list it; without any, no row.

    Each predicate is an expression of its own, so texts are never spliced together.
    """
    mine = [predicate(t) for t in dict.fromkeys(p.filter_predicate for p in policies)]
    # Used in a WHERE, a null result already hides the row; leaving the
    # predicate bare lets Spark push it into the Parquet scan.
    return _balanced(mine, Column.__or__) if mine else F.lit(False)


def referenced_columns(predicate: str, columns: list[str]) -> frozenset[str]:
    """Columns a predicate may read: each column whose name occurs in the text as a word.

    A name inside a string literal also counts, so the set can only be too
    large, never too small, which keeps evaluation on distinct values exact.
    """
    found = set()
    for c in columns:
        if re.search(rf"(?<![A-Za-z0-9_]){re.escape(c)}(?![A-Za-z0-9_])", predicate, re.IGNORECASE):
            found.add(c)
    return frozenset(found)


def _string(text: str) -> str:
    """``text`` as a literal of Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _masks(texts: list[str], name: str) -> dict[str, Column]:
    """Columns of bits: bit k of column j tells whether predicate ``texts[j * MASK_BITS + k]`` is TRUE.

    Each column is one SQL text: thousands of expressions built one by one cost more than the job.
    """
    out = {}
    for start in range(0, len(texts), MASK_BITS):
        bits = [f"CASE WHEN ({_column_quotes(t)}) THEN {1 << k}L ELSE 0L END"
                for k, t in enumerate(texts[start : start + MASK_BITS])]
        out[f"{name}_{start // MASK_BITS}"] = F.expr(" + ".join(bits))
    return out


def _columns_named(policies: list[Policy], rows: DataFrame) -> dict[tuple[str, ...], list[Policy]]:
    """Policies by the columns that their predicates name."""
    named: dict[tuple[str, ...], list[Policy]] = {}
    for p in policies:
        named.setdefault(tuple(sorted(referenced_columns(p.filter_predicate, rows.columns))), []).append(p)
    return named


def _value_counts(rows: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """About how many distinct values each set of columns has."""
    sets = [c for c in sets if c]
    return dict(zip(sets, rows.agg(*[F.approx_count_distinct(F.struct(*c)) for c in sets]).first())) if sets else {}


def _marked(rows: DataFrame, policies: list[Policy], indexed_values: int,
            sizes: dict[tuple[str, ...], int] | None) -> tuple[DataFrame, list[str], Column]:
    """``rows`` with columns of bits, their names, and the ids of the policies whose bits are set."""
    named = _columns_named(policies, rows)
    sizes = _value_counts(rows, list(named)) if sizes is None else sizes
    marked, names, decoded = rows, [], []
    for i, (columns, own) in enumerate(sorted(named.items(), key=lambda n: n[0])):
        texts: dict[str, list[str]] = {}
        for p in own:
            texts.setdefault(p.filter_predicate, []).append(p.policy_id)
        masks = _masks(list(texts), f"_m{i}")
        if not columns or sizes[columns] > indexed_values:
            marked = marked.withColumns(masks)
        else:
            values = rows.select(*columns).distinct()
            index = values.select(*[F.col(c).alias(f"_v{k}") for k, c in enumerate(columns)],
                                  *[m.alias(name) for name, m in masks.items()])
            same = [marked[c].eqNullSafe(index[f"_v{k}"]) for k, c in enumerate(columns)]
            marked = marked.join(F.broadcast(index), same, "left").drop(*[f"_v{k}" for k in range(len(columns))])
        names += masks
        for k, ids in enumerate(texts.values()):
            decoded.append(f"CASE WHEN (_m{i}_{k // MASK_BITS} & {1 << k % MASK_BITS}L) != 0L "
                           f"THEN array({', '.join(map(_string, ids))}) END")
    return marked, names, F.expr(f"flatten(array_compact(array({', '.join(decoded)})))") if policies else F.array(F.lit(ALL_ROWS))


def admitted_totals(rows: DataFrame, policies: list[Policy], keys: list[str], indexed_values: int = INDEXED_VALUES,
                    sizes: dict[tuple[str, ...], int] | None = None) -> DataFrame:
    """Row count ``_n`` and value ``_s`` per combination of ``keys`` and admitting policies.

    Predicates are indexed by the columns they name. Each such set of columns has few distinct
    values; its predicates are judged once per value, and every row looks its value up in that
    small table while it is scanned. Sets with more than ``indexed_values`` values are judged row
    by row instead; ``sizes`` tells their numbers where they are known. Only sums per combination
    are shuffled. ``_admitted`` lists the ids of the policies that are TRUE, or a single marker for
    everybody where there is no policy. Combinations multiply over unrelated columns, so give
    many policies in the parts that :func:`related_parts` makes.
    """
    marked, names, admitted = _marked(rows, policies, indexed_values, sizes)
    groups = marked.groupBy(*names, *keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_s"))
    return groups.select(admitted.alias("_admitted"), *keys, "_n", "_s")


@dataclass(frozen=True)
class Part:
    """Policies over related columns, with the number of values of each set of columns they name."""

    policies: list[Policy]
    sizes: dict[tuple[str, ...], int]


def related_parts(rows: DataFrame, policies: list[Policy], indexed_values: int = INDEXED_VALUES) -> list[Part]:
    """Deal policies into parts, so that a part's policies admit rows in few combinations.

    Policies go together when the columns that they name lie in one set of columns with at most
    ``indexed_values`` values: a part then has no more combinations than that set has values.
    """
    named = _columns_named(policies, rows)
    sizes = _value_counts(rows, list(named))
    small = [c for c in named if c and sizes[c] <= indexed_values]
    dealt: dict[tuple[str, ...], list[Policy]] = {}
    for columns in sorted(named):
        wider = [c for c in small if set(columns) <= set(c)]
        dealt.setdefault(max(wider, key=lambda c: (len(c), c), default=columns), []).extend(named[columns])
    return [Part(own[at : at + COUNTED_AT_ONCE], sizes)
            for own in dealt.values() for at in range(0, len(own), COUNTED_AT_ONCE)]


def _exploded(groups: DataFrame, admitted: Column, *columns: str) -> DataFrame:
    """One row per group and admitting policy.

    For a plain ``explode`` Spark adds a filter on the array and moves it below the grouping, where
    it would judge every predicate again for every row.
    """
    return groups.select(F.explode_outer(admitted).alias("policy_id"), *columns).where(F.col("policy_id").isNotNull())


def totals_per_policy(rows: DataFrame, parts: list[Part], keys: list[str]) -> DataFrame:
    """Row count ``_n`` and value ``_s`` per policy (``policy_id``) and ``keys`` over the rows it admits.

    Each part is a job of its own: Spark plans a few hundred predicates at a time.
    """
    each = []
    for part in parts or [NO_POLICY]:
        groups = _exploded(admitted_totals(rows, part.policies, keys, sizes=part.sizes), F.col("_admitted"), *keys, "_n", "_s")
        each.append(stored(groups.groupBy("policy_id", *keys).agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")), "totals"))
    return reduce(DataFrame.unionByName, each)


def distinct_per_policy(rows: DataFrame, parts: list[Part], keys: list[str]) -> DataFrame:
    """How many distinct values of ``keys`` the rows that each policy admits have, as ``_n``.

    Bits are merged per value of ``keys``, so no value is copied for each policy that shows it.
    """
    counts = []
    for part in parts or [NO_POLICY]:
        named = {c for columns in _columns_named(part.policies, rows) for c in columns}
        values = rows.select(*keys, *sorted(named - set(keys))).distinct()
        marked, names, admitted = _marked(values, part.policies, INDEXED_VALUES, part.sizes)
        if named - set(keys):
            marked = marked.groupBy(*keys).agg(*[F.bit_or(n).alias(n) for n in names])
        counts.append(stored(_exploded(marked, admitted).groupBy("policy_id").agg(F.count(F.lit(1)).alias("_n")), "distinct"))
    return reduce(DataFrame.unionByName, counts)


#: Stands for an empty list of parts: it admits nothing.
NO_POLICY = Part([Policy("", "FALSE")], {})


def visibility_pairs(in_force_on_table: DataFrame, principals: DataFrame) -> DataFrame:
    """(policy_id, principal) for each distinct predicate that applies to one of ``principals``.

    The predicate's text stands for all policies that have it. Without policies in force TRUE
    applies to everybody.
    """
    readers = principals.select("principal").distinct()
    if in_force_on_table.isEmpty():
        return readers.select(F.lit("TRUE").alias("policy_id"), "principal")
    return grantee_pairs(in_force_on_table.withColumn("policy_id", F.col("filter_predicate"))).join(readers, "principal")


def shared_views(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Principals with the same policies see the same rows, so each set of policies counts once.

    Returns (policy_id, principal) with one number per set in place of the principals, and
    (principal, view) with each principal's number.
    """
    sets = pairs.groupBy("principal").agg(F.sort_array(F.collect_set("policy_id")).alias("_set"))
    sets = sets.withColumn("view", F.sha2(F.to_json("_set"), 256))
    views = sets.select("view", "_set").distinct()
    return views.select(F.explode("_set").alias("policy_id"), F.col("view").alias("principal")), sets.select("principal", "view")


def any_of(texts: Iterable[str]) -> str:
    """A predicate that is TRUE where one of ``texts`` is.

    Valid predicates were parsed in parentheses, so none reaches beyond its own.
    """
    texts = sorted(set(texts))
    return "TRUE" if "TRUE" in texts else " OR ".join(f"({t})" for t in texts) or "FALSE"


def view_policies(shared: DataFrame) -> list[Policy]:
    """One policy per set of predicates in ``shared``, as :func:`shared_views` gives them: what the set admits."""
    sets = shared.groupBy("principal").agg(F.collect_list("policy_id").alias("texts")).collect()
    return [Policy(r.principal, any_of(r.texts)) for r in sorted(sets)]


def per_principal(rows: DataFrame, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Row count ``_n`` and value ``_s`` per principal and ``keys`` over the rows the principal sees.

    ``pairs`` are those of :func:`visibility_pairs`. Each set of predicates is counted once, as a
    policy of its own, and its sums then reach the principals who have it.
    """
    shared, views = shared_views(pairs)
    totals = totals_per_policy(rows, related_parts(rows, view_policies(shared)), keys)
    return totals.withColumnRenamed("policy_id", "view").join(views, "view").drop("view")


def redundant_entries(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """(policy_id, principal) pairs that can go without the principal losing a row.

    ``groups`` are rows counted per set of admitting policies. An entry is needed where it is the
    only one that admits a group to its principal. Principals with the same policies are judged
    once. ``filas`` counts the rows that the policy admits.
    """
    group = F.sha2(F.to_json("_admitted"), 256).alias("_group")
    admits = groups.select(group, F.explode("_admitted").alias("policy_id"), "_n")
    filas = admits.groupBy("policy_id").agg(F.sum("_n").alias("filas"))
    shared, views = shared_views(pairs)
    reached = admits.join(shared, "policy_id").groupBy("_group", "principal").agg(
        F.count(F.lit(1)).alias("ways"), F.min("policy_id").alias("policy_id"))
    needed = reached.where("ways = 1").select("policy_id", "principal").distinct()
    spare = shared.join(needed, ["policy_id", "principal"], "left_anti").withColumnRenamed("principal", "view")
    return spare.join(views, "view").join(filas, "policy_id", "left").select(
        "policy_id", "principal", F.coalesce("filas", F.lit(0)).cast("bigint").alias("filas"))


def redundant_predicates(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """:func:`redundant_entries` over all ``rows``, for the ``pairs`` of :func:`visibility_pairs`.

    What a principal can do without depends on the principal's own policies only. So principals
    are dealt by the columns that their policies name, and each part's rows are grouped by the
    policies of that part.
    """
    spark = rows.sparkSession
    shared, views = shared_views(pairs)
    sets = {r.principal: sorted(r.texts) for r in
            shared.groupBy("principal").agg(F.collect_list("policy_id").alias("texts")).collect()}
    judged = {t: Policy(t, t) for texts in sets.values() for t in texts}
    sizes = _value_counts(rows, list(_columns_named(list(judged.values()), rows)))
    found = []
    # A set's predicates are joined here only to find the columns that they name.
    for part in related_parts(rows, [Policy(view, "\n".join(texts)) for view, texts in sorted(sets.items())]):
        texts = sorted({t for p in part.policies for t in sets[p.policy_id]})
        groups = stored(admitted_totals(rows, [judged[t] for t in texts], [], sizes=sizes), "admitted")
        own = spark.createDataFrame([(t, p.policy_id) for p in part.policies for t in sets[p.policy_id]],
                                    "policy_id string, principal string")
        found.append(redundant_entries(groups, own))
    if not found:
        return spark.createDataFrame([], "policy_id string, principal string, filas bigint")
    return reduce(DataFrame.unionByName, found).withColumnRenamed("principal", "view").join(views, "view").drop("view")
