"""Document quality rules: fixed base limits and a decision list learned from labels.

The counts, the base limits and the learned rules are all Spark expressions, so
a corpus is judged in one scan without a shuffle.  The learned part is a
decision list: sequential covering takes labelled measures, grows a conjunction
of thresholds that covers rejected documents, prunes it on held-out rows, keeps
it if it is precise there, removes what it covers and goes on.  The list is
applied as one ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.llm.corpus import read_table

#: Counts of one text.  Three-word windows become numbers, the hash above the
#: window's position, so equal windows are neighbours once sorted; the position
#: takes only as many bits as the text's length needs.  `transform(array(v), x -> ...)[0]`
#: names a value, so it is computed once a row.
_COUNTS_SQL = r"""
transform(array(regexp_extract_all(coalesce({text}, ''), r'[^\x20\x09-\x0D]+', 0)), w -> named_struct(
  'n_words', cast(size(w) as bigint),
  'word_chars', cast(length(array_join(w, '')) as bigint),
  'n_symbols', cast(regexp_count(coalesce({text}, ''), r'[#*$%&|<>]') as bigint),
  'n_dup_lines', transform(
      array(filter(split(coalesce({text}, ''), r'\n', -1), l -> l rlike r'[^\x20\x09-\x0D]')),
      lines -> cast(size(lines) - size(array_distinct(lines)) as bigint))[0],
  'n_repeat_words', if(size(w) < 4, 0L, transform(array(length(bin(size(w)))), b -> transform(
      array(sort_array(transform(sequence(0, size(w) - 3),
          i -> shiftleft(xxhash64(w[i], w[i + 1], w[i + 2]), b) | cast(i as bigint)))),
      s -> transform(
          array(sort_array(transform(
              filter(s, (x, j) -> coalesce(shiftright(x, b) = shiftright(get(s, j - 1), b), false)
                               or coalesce(shiftright(x, b) = shiftright(get(s, j + 1), b), false)),
              x -> x & (shiftleft(1L, b) - 1L)))),
          p -> aggregate(transform(p, (x, j) -> least(3L, coalesce(get(p, j + 1) - x, 3L))), 0L, (a, x) -> a + x)
      )[0])[0])[0])
))[0]
"""

#: What learned rules may set thresholds on, as SQL over the counts.
MEASURES = {
    "n_words": "cast(counts.n_words as double)",
    "chars_per_word": "counts.word_chars / greatest(counts.n_words, 1)",
    "symbols_per_word": "counts.n_symbols / greatest(counts.n_words, 1)",
    "dup_lines_per_word": "counts.n_dup_lines / greatest(counts.n_words, 1)",
    "repeat_share": "counts.n_repeat_words / greatest(counts.n_words, 1)",
}

BASE_FAILED = "counts.n_words < 50 or 100 * counts.n_repeat_words > 50 * counts.n_words"

#: Labelled documents that a decision list is learned from at most.
MAX_LABELLED = 20_000


def text_counts(text: str) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the named column.

    A null text counts as an empty one.
    """
    return F.expr(_COUNTS_SQL.format(text=f"`{text}`"))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool  # true: the measure is at least the threshold; false: at most
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.measure] >= self.threshold if self.above else x[self.measure] <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which every condition holds."""

    conditions: tuple[Condition, ...]

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([c.holds(x) for c in self.conditions])

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def sql(self) -> str:
        return " and ".join(
            f"({MEASURES[c.measure]}) {'>=' if c.above else '<='} double('{c.threshold!r}')" for c in self.conditions
        )


def _subset(x: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[rows] for k, v in x.items()}


def _gain(hit_bad: np.ndarray, hit_good: np.ndarray, bad: int, good: int) -> np.ndarray:
    """Information gained by narrowing a rule's cover from (bad, good) to (hit_bad, hit_good)."""
    share = np.log2((hit_bad + 1e-9) / (hit_bad + hit_good + 1e-9) + 1e-12)
    return hit_bad * (share - np.log2(bad / (bad + good)))


def _best_condition(x: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the highest gain over all measures and both directions."""
    best, found = 1e-6, None
    n_bad, n_good = int(bad.sum()), int((~bad).sum())
    for name, values in x.items():
        order = np.argsort(values, kind="stable")
        v, b = values[order], bad[order]
        up_bad, up_good = np.cumsum(b), np.cumsum(~b)
        cut = np.flatnonzero(v[1:] > v[:-1])  # between equal values there is no threshold
        if not len(cut):
            continue
        middle = (v[cut] + v[cut + 1]) / 2
        for above in (False, True):
            hb = n_bad - up_bad[cut] if above else up_bad[cut]
            hg = n_good - up_good[cut] if above else up_good[cut]
            gain = _gain(hb, hg, n_bad, n_good)
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, found = float(gain[k]), Condition(name, above, float(middle[k]))
    return best, found


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule | None:
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and bad.any() and not bad.all():
        _, c = _best_condition(x, bad)
        if c is None:
            break
        conditions.append(c)
        rows = c.holds(x)
        x, bad = _subset(x, rows), bad[rows]
    return Rule(tuple(conditions)) if conditions else None


def _worth(rule: Rule, x: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = rule.holds(x)
    return float((hit & bad).sum() - (hit & ~bad).sum()) / max(1, int(hit.sum()))


def _grow_and_prune(x: dict[str, np.ndarray], bad: np.ndarray, held: np.ndarray, max_conditions: int) -> Rule | None:
    rule = _grow(_subset(x, ~held), bad[~held], max_conditions)
    if rule is None:
        return None
    shorter = [Rule(rule.conditions[:k]) for k in range(1, len(rule.conditions) + 1)]
    return max(shorter, key=lambda r: (_worth(r, _subset(x, held), bad[held]), -len(r.conditions)))


def learn_rules(
    x: dict[str, np.ndarray],
    bad: np.ndarray,
    *,
    min_precision: float = 0.95,
    min_cover: int = 5,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> list[Rule]:
    """A decision list that rejects rows marked `bad`, by sequential covering.

    A rule grows on two thirds of the rows and is pruned on the rest: final
    conditions are dropped from it while that does not make it worse there.
    Each third is held out in turn and the rule that rejects the most is taken,
    of those that cover `min_cover` rows and are as precise as `min_precision`
    over all rows left; learning ends when there is none.  With no bad or no
    good rows the list is empty.
    """
    rules: list[Rule] = []
    bad = np.asarray(bad, dtype=bool)
    while len(rules) < max_rules and bad.any() and not bad.all():
        found: list[tuple[int, Rule]] = []
        for third in range(3):
            held = np.arange(len(bad)) % 3 == third
            rule = _grow_and_prune(x, bad, held, max_conditions)
            if rule is not None:
                hit = rule.holds(x)
                if hit.sum() >= min_cover and (hit & bad).sum() >= min_precision * hit.sum():
                    found.append((int((hit & bad).sum()), rule))
        if not found:
            break
        rule = max(found, key=lambda f: f[0])[1]
        hit = rule.holds(x)
        rules.append(rule)
        x, bad = _subset(x, ~hit), bad[~hit]
    return rules


def labelled_measures(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Measures and rejections of labelled documents that pass the base limits.

    At most `max_rows` labelled documents are looked at, chosen by the hash of
    their id.  Only these ids are broadcast, and only their texts are counted.
    """
    chosen = (
        labels.filter("quality is not null and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", text_counts("text").alias("counts"))
        .select("doc_id", "quality", F.expr(BASE_FAILED).alias("failed"), *[F.expr(m).alias(k) for k, m in MEASURES.items()])
        .toPandas()  # filtered only here, as Spark would count every text to filter before the join
        .query("not failed")
        .sort_values(["doc_id", "quality"], ignore_index=True)
    )
    return {m: rows[m].to_numpy(dtype=float) for m in MEASURES}, rows["quality"].to_numpy() == 0


def judge(documents: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """`documents` with the columns counts, base_failed, rejected_by and kept added (replacing any of these names).

    A document fails the base limits with fewer than 50 words, or with more
    than half of its words in repeated three-word windows; null and empty texts
    thus fail.  `rejected_by` is the first learned rule that holds, or null.
    Repeated rows are judged alike, and other columns pass through.
    """
    fired = "coalesce(" + ", ".join(
        [f"case when {r.sql()} then '{r}' end" for r in rules] + ["cast(null as string)"]
    ) + ")"
    return (
        documents.withColumn("counts", text_counts(text))
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("rejected_by", F.expr(fired))
        .withColumn("kept", F.expr("not base_failed and rejected_by is null"))
    )


def rules_for(documents: DataFrame, labels: DataFrame) -> list[Rule]:
    return learn_rules(*labelled_measures(documents, labels))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base result and verdict of every document, with rules learned from the labels table."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = rules_for(documents, read_table(spark, folder, "labels"))
    return judge(documents, rules).select("doc_id", "counts.*", "base_failed", "kept", "rejected_by")
