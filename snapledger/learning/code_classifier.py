"""Predict a row's code from its description and price.

This is naive Bayes with two changes that matter for small training sets. Word likelihoods are
smoothed with a background distribution, so one unrelated word cannot rule a code out. A code's log
price follows a heavy-tailed Student's t-distribution, so an outlier price cannot either.

Weights are stored in a sparse (word, code) table of any size, and rows are scored by joining to it.
The candidates are all codes seen with one of the row's words or in its price bucket. The highest
score wins, with ties going to the greatest code. Without candidates, only prior and price are used.
Codes are scored in blocks: a few likely blocks first, then any others that cannot be pruned by an
upper bound on their scores. Words shared by many codes therefore add work only for rows that
their other words leave unresolved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from snapledger.functions.numbers import grid_percentile, is_finite
from snapledger.functions.text import distinct_words
from snapledger.learning.code_blocks import BaseScore, CodeBlocks
from snapledger.operators.skew import lookup, tiled_join
from snapledger.sources.files import publish_table
from snapledger.sources.folders import Folder
from snapledger.sources.scratch import materialize

_UNRELATED_WORD_SHARE = 0.6
_DEGREES_OF_FREEDOM = 4
_MIN_SPREAD = 0.1
# Decimal sums, unlike double sums, do not depend on partitioning.
_WEIGHT_DECIMAL_TYPE = "decimal(8,5)"
_BASE_DECIMAL_TYPE = "decimal(18,12)"


@dataclass(frozen=True)
class CodeClassifier:
    """A classifier persisted under `folder` as the tables `codes`, `words` and `weights`."""

    folder: Folder
    text: str
    measure: str

    def fit(self, train_df: DataFrame, label_col: str) -> CodeClassifier:
        """Train and save a model that predicts `label_col`, unless one is already saved."""
        self.folder.write_once(lambda _: self._learn(train_df, label_col))
        return self

    def suggest(self, df: DataFrame) -> DataFrame:
        """Add the predicted code as `suggested`, null only if there was no training data."""
        codes = self._read("codes")
        mean_iqr = F.sum(
            col("n_rows") * zeroifnull("spread").cast(_WEIGHT_DECIMAL_TYPE)
        ) / F.sum("n_rows")
        scale = max(_MIN_SPREAD, 0.75 * float(codes.select(mean_iqr).first()[0] or 0))

        def base_score(code_stats: Column) -> Column:
            distance = zeroifnull((col("size") - code_stats["centre"]) / scale)
            penalty = (
                (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(distance**2 / _DEGREES_OF_FREEDOM)
            )
            return (log(code_stats["n_rows"]) - penalty).cast(_BASE_DECIMAL_TYPE)

        # Deduplicate rows by words and rounded log price, so each distinct case is scored once.
        log_price = F.round(self._size() * 20) / 20
        case_key = xxhash64(sort_array(self._words()), log_price).alias("_case")
        cases = df.select(
            case_key, log_price.alias("size"), self._words().alias("words")
        )
        predictions = materialize(
            self._search(materialize(cases.dropDuplicates(["_case"])), base_score)
        )
        suggested = col("_best").alias("suggested")
        return lookup(df.select("*", case_key), predictions, ["_case"]).select(
            *df.columns, suggested
        )

    def _learn(self, train_df: DataFrame, label_col: str) -> None:
        q1, median, q3 = (
            grid_percentile(self._size(), quantile) for quantile in (0.25, 0.5, 0.75)
        )
        code_stats = train_df.groupBy(col(label_col).alias("code")).agg(
            count("*").alias("n_rows"),
            median.alias("centre"),
            (q3 - q1).alias("spread"),
        )
        codes = publish_table(code_stats, self.folder / "codes")
        code_words = train_df.select(
            col(label_col).alias("code"), explode(self._words()).alias("word")
        )
        counts = materialize(code_words.groupBy("word", "code").count())
        totals = count("*").alias("n_codes"), F.sum("count").alias("n_uses")
        words = publish_table(
            counts.groupBy("word").agg(*totals), self.folder / "words"
        )

        prior = col("n_rows") / codes.select(zeroifnull(F.sum("n_rows"))).first()[0]
        related_odds = (1 - _UNRELATED_WORD_SHARE) / _UNRELATED_WORD_SHARE
        weight = log1p(related_odds * col("count") / col("n_uses") / prior)
        weight = (
            when(col("word").startswith("#"), 0)
            .otherwise(weight)
            .cast(_WEIGHT_DECIMAL_TYPE)
        )
        weights = (
            counts.join(words, "word").join(codes, "code").withColumn("weight", weight)
        )
        publish_table(weights.select("word", "code", "weight"), self.folder / "weights")

    def _search(self, cases: DataFrame, base_score: BaseScore) -> DataFrame:
        """Return each case's `_best` code, ranked by `base_score` plus its word weights."""
        blocks = CodeBlocks(self._read("codes"), self._read("weights"), base_score)
        cases = self._with_favourite(cases, base_score)
        if blocks.n_blocks == 1:
            best_codes = blocks.best_of(cases.select("*", blocks.of("favourite.code")))
        else:
            best_codes = self._best_across(blocks, cases)
        scored_cases = cases.join(best_codes, "_case", "left")
        return scored_cases.select(
            "_case", coalesce("best.code", "favourite.code").alias("_best")
        )

    def _best_across(self, blocks: CodeBlocks, cases: DataFrame) -> DataFrame:
        """Return each case's `best` score and code in any block, among codes sharing a word."""

        def score_blocks(case_blocks: DataFrame) -> DataFrame:
            return blocks.best_of(
                materialize(case_blocks.join(cases.drop("favourite"), "_case"))
            )

        max_weight_code = F.max(struct("weight", "code")).alias("heaviest")
        words = self._read("weights").groupBy("word").agg(max_weight_code)
        words = materialize(self._read("words").join(words, "word"))
        case_words = cases.select("_case", "favourite", explode("words").alias("word"))
        case_words = lookup(case_words, words, ["word"], "inner")
        seed_blocks = cases.select("_case", blocks.of("favourite.code"))
        seed_blocks = seed_blocks.union(
            case_words.select("_case", blocks.of("heaviest.code"))
        )
        seed_blocks = materialize(seed_blocks.distinct())
        best = F.max("best").alias("best")
        initial_best = materialize(score_blocks(seed_blocks).groupBy("_case").agg(best))

        # A better code is found through its rarest word. That word's weight must cover the gap
        # between the best score and the top base score plus the max weights of more common words.
        rarity_window = Window.partitionBy("_case").orderBy(desc("n_codes"), "word")
        max_weight = col("heaviest.weight")
        required_weight = col("needed")
        upper_bound = (
            col("favourite.score") + F.sum(max_weight).over(rarity_window) - max_weight
        )
        may_win_tie = (max_weight == required_weight) & (
            col("favourite.code") > col("best.code")
        )
        unresolved = materialize(
            case_words.join(initial_best, "_case")
            .withColumn("needed", col("best.score") - upper_bound)
            .filter((max_weight > required_weight) | may_win_tie)
            .select("_case", "word", "needed")
        )
        candidates = tiled_join(unresolved, blocks.top_weights(), ["word"])
        candidates = (
            candidates.filter(col("weight") >= required_weight)
            .select("_case", "block")
            .subtract(seed_blocks)
        )
        return initial_best.union(score_blocks(candidates)).groupBy("_case").agg(best)

    def _with_favourite(self, cases: DataFrame, base_score: BaseScore) -> DataFrame:
        """Add `favourite`: the best score and code based on prior and price alone.

        Log prices and centres are quantized, so the cross join does not grow with rows or codes.
        """
        most_frequent = F.max(struct("n_rows", "code", "centre")).alias("largest")
        codes = (
            self._read("codes")
            .dropna(subset="code")
            .groupBy("centre")
            .agg(most_frequent)
        )
        pairs = cases.select("size").distinct().crossJoin(codes.select("largest"))
        score = base_score(col("largest")).alias("score")
        baseline = F.max(struct(score, "largest.code")).alias("favourite")
        baseline_by_price = materialize(
            pairs.groupBy(col("size").alias("at")).agg(baseline)
        )
        return cases.join(
            broadcast(baseline_by_price), col("size").eqNullSafe(col("at"))
        ).drop("at")

    def _words(self) -> Column:
        """Return the text's words plus a price bucket token used only to generate candidates."""
        price_bucket = concat_ws("", lit("#"), floor(self._size() * 2))
        return array_append(distinct_words(coalesce(self.text, lit(""))), price_bucket)

    def _size(self) -> Column:
        """Return the log of the measure, or null unless the measure is positive and finite."""
        return when(is_finite(col(self.measure)), log(self.measure))

    def _read(self, table_name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / table_name).path)
