"""Record linkage for facilities that were re-registered under a new code.

A code succeeds another if it opens around the time the other closes, with a similar name and
procedure mix. Candidate pairs come from *blocking* on name key and handover month. If one side of
a block has only a few codes, they are scored against every code on the other side. In larger
blocks, each code is scored against its nearest neighbours by procedure mix, found with an exact
search that avoids a cross join. Codes whose best matches tie are reported as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions.measures import array_sum, month_number, month_start
from caretally.functions.text import strip, words
from caretally.model import EXTRACT, FACILITY, PROCEDURE, REGIONAL
from caretally.operators import neighbours
from caretally.operators.cleaning import sound_rows
from caretally.operators.joins import lookup, union_all
from caretally.operators.ranking import top_per_group
from caretally.operators.star import Star
from caretally.parallel import run_concurrently
from caretally.plans.learning.identity import (
    CODE,
    assign_connected_components,
    collect_facility_names,
)
from caretally.reports import report
from caretally.sources.literals import literal_array
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star, read_table

# Words at least this long still match with one character substituted, deleted or inserted.
_MIN_FUZZY_WORD_LENGTH = 7


@dataclass(frozen=True)
class SuccessionCriteria:
    """Thresholds for linking a facility code to its successor.

    A code is closed after ``silent_months`` without activity. Its successor must open between
    ``overlap_months`` before its last month and ``gap_months`` after it. A code's earliest rows, up
    to ``stray_share`` of its total, are treated as late-arriving and do not set its opening month.
    In a large block, ``rivals`` is the number of nearest neighbours each code is scored against.
    """

    silent_months: int = 3
    overlap_months: int = 1
    gap_months: int = 6
    stray_share: float = 0.04
    name_similarity: float = 0.6
    mix_similarity: float = 0.5
    rivals: int = 5


def _build_activity_profiles(
    activity: DataFrame, criteria: SuccessionCriteria
) -> DataFrame:
    """Compute each active code's ``opened`` and ``closed`` months and its procedure ``mix``.

    The mix is sorted by descending fact count.
    """
    fact_counts = (
        activity.withColumn("month", month_number("competencia"))
        .groupingSets(
            [[CODE, "month"], [CODE, "cod_subgrupo"]], CODE, "month", "cod_subgrupo"
        )
        .agg(F.sum("facts").alias("facts"))
    )
    window = Window.partitionBy(CODE)
    month = F.col("month")
    dated_facts = F.sum(F.when(month.isNotNull(), F.col("facts")))
    has_opened = dated_facts.over(
        window.orderBy(month)
    ) > criteria.stray_share * dated_facts.over(window)
    mix_entry = F.when(
        F.col("cod_subgrupo").isNotNull(), F.struct("facts", "cod_subgrupo")
    )
    return (
        fact_counts.withColumn("under_way", has_opened)
        .groupBy(CODE)
        .agg(
            F.min(F.when(F.col("under_way"), month)).alias("opened"),
            F.max(month).alias("closed"),
            F.sort_array(F.collect_list(mix_entry), asc=False).alias("mix"),
        )
    )


def _build_name_blocking_keys(names: DataFrame) -> DataFrame:
    """Build blocking keys from each code's ``words``: the full name and its rarest word.

    The rarest word is the one used by the fewest codes. Sufficiently long rarest words also share a
    key if they differ by one character.
    """
    tokenized = materialize(
        names.select(CODE, words(F.col("nome")).alias("words")).distinct()
    )
    tokens = tokenized.withColumn("word", F.explode("words"))
    word_frequencies = tokens.groupBy("word").agg(
        F.countDistinct(CODE).alias("bearers")
    )
    with_rarest = materialize(
        lookup(tokens, word_frequencies, "word", spread_by=CODE)
        .groupBy(CODE, "words")
        .agg(F.min(F.struct("bearers", "word"))["word"].alias("rarest"))
    )
    word = F.col("rarest")
    deletions = F.transform(
        F.sequence(F.lit(1), F.length(word) + 1),
        lambda pos: F.overlay(word, F.lit(""), pos, 1),
    )
    variants = with_rarest.where(F.length(word) >= _MIN_FUZZY_WORD_LENGTH).withColumn(
        "name_key", F.explode(deletions)
    )
    shared_key_flags = variants.groupBy("name_key").agg(
        (F.min(word) != F.max(word)).alias("bridges")
    )
    fuzzy_keys = lookup(
        variants,
        shared_key_flags.where("bridges"),
        "name_key",
        "left_semi",
        spread_by=CODE,
    )
    exact_keys = with_rarest.withColumn(
        "name_key", F.explode(F.array(F.array_join("words", " "), word))
    )
    return exact_keys.unionByName(fuzzy_keys).drop("rarest").distinct()


def _assign_blocks(
    careers: DataFrame, name_keys: DataFrame, criteria: SuccessionCriteria
) -> DataFrame:
    """Assign codes to blocks, returning one row per code, ``block`` and side (``closing`` or not).

    ``smaller_side`` is the number of codes on the smaller side of the block.
    """
    min_month, max_month = careers.agg(F.min("opened"), F.max("closed")).first()
    closed = F.col("closed")
    keyed_profiles = lookup(name_keys, careers, CODE, spread_by="name_key")
    handover_months = F.sequence(
        closed - criteria.overlap_months, closed + criteria.gap_months
    )
    closing = keyed_profiles.where(
        closed + criteria.silent_months <= F.lit(max_month)
    ).select(
        "*", F.lit(True).alias("closing"), F.explode(handover_months).alias("handover")
    )
    opening = keyed_profiles.where(F.col("opened") > F.lit(min_month)).select(
        "*", F.lit(False).alias("closing"), F.col("opened").alias("handover")
    )
    block_id = F.xxhash64("name_key", "handover").alias("block")
    block_members = materialize(
        closing.unionByName(opening).select(block_id, "closing", CODE).distinct()
    )
    block_sizes = (
        block_members.groupBy("block")
        .agg(
            F.least(F.count_if("closing"), F.count_if(~F.col("closing"))).alias(
                "smaller_side"
            )
        )
        .where(F.col("smaller_side") > 0)
    )
    return lookup(block_members, materialize(block_sizes), "block", spread_by=CODE)


def _pair_by_nearest_mix(
    large_blocks: DataFrame, careers: DataFrame, count: int
) -> DataFrame:
    """Pair each code with its nearest neighbours by procedure mix on the block's other side."""
    mix_entries = careers.select(CODE, F.inline("mix"))
    subgroups = sorted(
        code for (code,) in mix_entries.select("cod_subgrupo").distinct().collect()
    )
    feature_index = (
        F.array_position(literal_array(subgroups, "string"), F.col("cod_subgrupo")) - 1
    )
    amounts = large_blocks.join(mix_entries, CODE).withColumn(
        "axis", feature_index.cast("int")
    )
    amounts = amounts.withColumnsRenamed(
        {"block": "space", CODE: "id", "facts": "amount"}
    )
    old_vectors, new_vectors = (
        neighbours.build_unit_vectors(amounts.where(side))
        for side in ("closing", "NOT closing")
    )

    def find_nearest_pairs(
        queries: DataFrame, vectors: DataFrame, *names: str
    ) -> DataFrame:
        nearest = neighbours.search(queries, vectors, len(subgroups), count)
        return nearest.select("id", F.explode("found.peer")).toDF(*names)

    return union_all(
        run_concurrently(
            large_blocks.sparkSession,
            partial(find_nearest_pairs, new_vectors, old_vectors, CODE, "predecessor"),
            partial(find_nearest_pairs, old_vectors, new_vectors, "predecessor", CODE),
        )
    )


def _generate_candidate_pairs(
    block_members: DataFrame, careers: DataFrame, num_neighbours: int
) -> DataFrame:
    """Generate (code, ``predecessor``) pairs, at most ``num_neighbours`` per block member."""
    is_large_block = F.col("smaller_side") > num_neighbours
    small_blocks = block_members.where(~is_large_block)
    closing = small_blocks.where("closing").select(
        "block", F.col(CODE).alias("predecessor")
    )
    pairs = (
        small_blocks.where("NOT closing")
        .join(closing, "block")
        .select(CODE, "predecessor")
    )
    if not block_members.where(is_large_block).isEmpty():
        pairs = pairs.unionByName(
            _pair_by_nearest_mix(
                block_members.where(is_large_block), careers, num_neighbours
            )
        )
    return pairs.distinct()


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product of two procedure mixes."""
    maps = [
        F.map_from_arrays(mix["cod_subgrupo"], mix["facts"]) for mix in (left, right)
    ]
    products = F.map_zip_with(*maps, lambda _, x, y: x.cast("double") * y)
    return array_sum(F.array_compact(F.map_values(products)))


def _jaccard(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def _trigrams(name_words: Column) -> Column:
    def extract_trigrams(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        starts = F.sequence(F.lit(1), F.length(word))
        return F.transform(starts, lambda start: F.substring(padded, start, 3))

    return F.flatten(F.transform(name_words, extract_trigrams))


def _offers(
    pairs: DataFrame, careers: DataFrame, names: DataFrame, criteria: SuccessionCriteria
) -> DataFrame:
    """Return the pairs that meet the criteria, with their similarities and match score (``merit``).

    Name similarity is the greater of the Jaccard similarities of words and of character trigrams.
    """
    profiles = names.select(CODE, "words").distinct().join(careers, CODE)
    features = F.struct(
        "words", _trigrams(F.col("words")).alias("triples"), "opened", "closed", "mix"
    )
    enriched_pairs = pairs.join(
        profiles.select(CODE, features.alias("new")), CODE
    ).join(
        profiles.select(F.col(CODE).alias("predecessor"), features.alias("old")),
        "predecessor",
    )
    old, new = F.col("old"), F.col("new")
    max_jaccard = F.greatest(
        *[_jaccard(old[field], new[field]) for field in ("words", "triples")]
    )
    norm_product = F.sqrt(_dot(old["mix"], old["mix"]) * _dot(new["mix"], new["mix"]))
    name_score = F.col("name_similarity")
    mix_score = F.col("mix_similarity")
    similarity = F.round(name_score * mix_score, 9)
    timing_score = -F.abs(F.col("months_apart") - 1)
    return (
        enriched_pairs.where(
            (old["opened"] < new["opened"]) & (old["closed"] < new["closed"])
        )
        .groupBy(
            CODE, "predecessor", (new["opened"] - old["closed"]).alias("months_apart")
        )
        .agg(
            F.max(max_jaccard).alias("name_similarity"),
            F.max(F.try_divide(_dot(old["mix"], new["mix"]), norm_product)).alias(
                "mix_similarity"
            ),
        )
        .where(
            (name_score >= criteria.name_similarity)
            & (mix_score >= criteria.mix_similarity)
        )
        .withColumn(
            "merit", F.struct(similarity.alias("fit"), timing_score.alias("time"))
        )
    )


def _match_mutual_best(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted matches and the candidate pairs left unresolved by ties.

    A pair is accepted if it is the unique best match for both its codes. Matching repeats on the
    unmatched codes, so a code whose best candidate is already matched falls back to its next best.
    """
    accepted = [candidates.limit(0)]
    while True:
        mutual_best = candidates
        for side in (CODE, "predecessor"):
            top_two = top_per_group(candidates, [side], [F.desc("merit")], 2)
            best_scores = top_two.groupBy(side).agg(
                F.max("merit").alias("merit"),
                ((F.count("*") == 1) | (F.min("merit") < F.max("merit"))).alias(
                    "clear"
                ),
            )
            mutual_best = mutual_best.join(
                best_scores.where("clear"), [side, "merit"], "left_semi"
            )
        mutual_best = materialize(mutual_best)
        if mutual_best.isEmpty():
            return union_all(accepted).drop("merit"), candidates
        accepted.append(mutual_best)
        unmatched = candidates.join(mutual_best, CODE, "left_anti").join(
            mutual_best, "predecessor", "left_anti"
        )
        candidates = materialize(unmatched)


def link_codes(
    activity: DataFrame,
    names: DataFrame,
    criteria: SuccessionCriteria = SuccessionCriteria(),
) -> DataFrame:
    """Return every active code with its active period, group, predecessor and match evidence.

    ``activity`` counts ``facts`` by code, month and subgroup, and ``names`` pairs each code with
    every ``nome`` it has used. ``status`` is ``linked`` in a group of several codes, ``ambiguous``
    if the code has candidate matches but a tie prevents linking, and otherwise ``distinct``.
    """
    careers, name_keys = run_concurrently(
        activity.sparkSession,
        lambda: materialize(_build_activity_profiles(activity, criteria)),
        lambda: materialize(_build_name_blocking_keys(names)),
    )
    pairs = _generate_candidate_pairs(
        _assign_blocks(careers, name_keys, criteria), careers, criteria.rivals
    )
    links, unresolved = _match_mutual_best(
        materialize(_offers(pairs, careers, name_keys, criteria))
    )
    ambiguous_codes = unresolved.select(
        F.explode(F.array(CODE, "predecessor")).alias(CODE)
    )
    status = F.when(F.col("group_size") > 1, "linked").when(
        F.col("count") > 0, "ambiguous"
    )
    return (
        assign_connected_components(
            careers.drop("mix"), links.select(CODE, "predecessor").toDF("left", "right")
        )
        .join(links, CODE, "left")
        .join(ambiguous_codes.groupBy(CODE).count(), CODE, "left")
        .select(
            CODE,
            "group_code",
            "group_size",
            status.otherwise("distinct").alias("status"),
            month_start(F.col("opened")).alias("first_month"),
            month_start(F.col("closed")).alias("last_month"),
            *links.columns[1:],
        )
    )


def find_successions(
    star: Star, extract: DataFrame, criteria: SuccessionCriteria = SuccessionCriteria()
) -> DataFrame:
    """Run :func:`link_codes` on the codes in the star schema and in the pending extracts."""
    grain = [CODE, "competencia", "cod_subgrupo"]
    stored = star.summable(*grain, over=[FACILITY, PROCEDURE]).drop("total")
    incoming = sound_rows(extract).select(*grain, F.lit(1).alias("facts"))
    return link_codes(
        stored.unionByName(incoming),
        collect_facility_names(star[FACILITY], extract),
        criteria,
    )


@report
def link_reregistered_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the codes of re-registered facilities by name, procedure mix and handover timing.

    Aggregating by ``group_code`` gives each facility a continuous history. See :func:`link_codes`
    for the columns and :class:`SuccessionCriteria` for the thresholds.
    """
    return find_successions(
        read_star(spark, data_dir), read_table(spark, data_dir, EXTRACT)
    )


@report
def link_regional_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the codes of re-registered facilities in the neighbouring region.

    Only rows with a positive quantity count as activity. The output schema matches
    ``link_reregistered_facilities``.
    """
    regional_df = read_table(spark, data_dir, REGIONAL).where(F.col("quantidade") > 0)
    activity = regional_df.withColumns(
        {"cod_subgrupo": strip(F.col("cod_subgrupo")), "facts": F.lit(1)}
    )
    return link_codes(
        activity, materialize(regional_df.select(CODE, "nome").dropna().distinct())
    )
