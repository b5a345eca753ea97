"""Quality rules: a ledger of what each text fails, and policies that read it.

Every rule is evaluated once per text.  The ledger keeps the measurements and one bit per
failed rule; a policy is a set of rules, so trying another policy, or leaving one rule
out, only reads bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from floodlake.session import cut_lineage, read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Each rule: its name and the condition under which a text fails it.  The order gives the bits,
# so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "4 * n_marks > n_words",
}

# Policies by version: the rules whose failure drops a text.
POLICIES = {
    1: ["few_words", "repeated_words"],
    2: ["few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "shouting"],
}
LATEST_POLICY = 2


def mask(names: list[str]) -> int:
    """The bits of these rules."""
    bits = {name: 1 << i for i, name in enumerate(RULES)}
    return sum(bits[name] for name in names)


def covered_words(starts: str, width: int = 3) -> Column:
    """How many positions windows of ``width`` at the ascending ``starts`` cover together."""
    reach = F.transform(starts, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - x, F.lit(width))))
    return F.aggregate(reach, F.lit(0), lambda a, b: a + b)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the measurements of its whole text, and ``failures``.

    A word counts as repeated if a window of three words around it occurs twice or more in
    the text.  Windows are found by sorting their hashes inside the row, so nothing is
    shuffled.  A null text counts as empty and fails ``few_words``; repeated rows each get
    their own result; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    parts = rows.select(
        "id",
        F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"!")).cast("long").alias("n_marks"),
    )
    # Materialised step by step: an array that a lambda reads must be a column, not an expression.
    windows = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    measured = parts.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_marks",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(windows, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    kept = [c for c in measured.columns if c != "windows"]
    # Most texts repeat no window; only the others sort theirs with their places.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeating = F.size(F.array_distinct("windows")) < F.size("windows")
    sorted_windows = measured.select(*kept, F.when(repeating, placed).alias("placed"))
    same = lambda x, j: F.coalesce(F.get("placed", j)["h"] == x["h"], F.lit(False))
    repeats = sorted_windows.select(
        *kept, F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1)).alias("repeats")
    ).select(*kept, F.sort_array(F.transform("repeats", lambda x: x["i"])).alias("starts"))
    counted = repeats.select(*kept, F.coalesce(covered_words("starts"), F.lit(0)).cast("long").alias("n_repeat_words"))
    failures = sum(
        (F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())), F.lit(0)
    )
    return counted.select(F.col("id").alias(id_col), *counted.columns[1:], failures.cast("long").alias("failures"))


def apply_policy(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """The ledger with ``kept``: whether no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0)


def ablations(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts kept if only that rule were left out.

    The ledger is first counted per distinct set of failures, of which there are few.
    """
    sets = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version]))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[version]]))
    each = sets.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return each.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        total(F.col("bits") == F.col("bit")).alias("kept_without_rule"),
    )


def with_ablations(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """The ledger with ``only_failure``, the one rule of the policy that drops a text, if it is one,
    and ``kept_without_rule``, how many texts the policy would keep more without that rule."""
    bits = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version])))
    only = F.coalesce(*[F.when(bits == mask([r]), F.lit(r)) for r in POLICIES[version]])
    # One row for each rule.
    report = F.broadcast(ablations(ledger, version).select(F.col("rule").alias("only_failure"), "kept_without_rule"))
    return ledger.withColumn("only_failure", only).join(report, "only_failure", "left")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule ledger of every document, with the base rules' verdict, the latest policy's and its ablations.

    The ledger is written once; policies and ablations only read its bits.
    """
    stored = cut_lineage(rule_ledger(read_table(spark, sf_dir, "documents")), "rules")
    ledger = with_ablations(apply_policy(stored))
    base = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[1]))) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & F.col("kept")).alias("kept"), "failures",
        "only_failure", "kept_without_rule",
    )
