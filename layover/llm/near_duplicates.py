"""Cluster near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets collapse into one node. Each bucket compares its members with a single centre,
so a bucket of n nodes needs n - 1 full set comparisons. The verified edges define the connected components.

This misses edges between members that are similar to each other but not to the centre. Members of buckets that still
span multiple components therefore get a second pass with prefix filtering: they are re-bucketed by their rarest
shingles, at least one of which any matching pair must share. Boilerplate shared by many dissimilar documents is not a
join key in this pass, and only pairs from different components are compared.

Aggregates per bucket, shingle or component are materialized before being joined back to the members. This lets Spark
split skewed keys, which it cannot do when a join reuses the partitioning of an aggregation.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.llm.batches import annotate
from layover.llm.minhash import (
    FINGERPRINT_FIELD,
    MinHashSketcher,
    compute_rows_per_band,
)
from layover.llm.tables import (
    broadcast_if_small,
    filter_documents_by_keys,
    with_row_id,
    text_hash,
    tiled_join,
)
from layover.operators.frames import Workspace, materialized
from layover.operators.graphs import connected_components
from layover.operators.joins import salted_join


class _ComponentLinker:
    """Verifies candidate pairs against the ``shingles`` of each ``node`` and tracks the connected components."""

    def __init__(
        self, workspace: Workspace, shingle_sets: DataFrame, threshold: Fraction
    ):
        self.work = workspace
        self.sets = shingle_sets
        self.threshold = threshold
        self.components = shingle_sets.select(
            "node", F.col("node").alias("component")
        ).limit(0)

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the given overlap and set sizes meet the Jaccard threshold, using exact arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def link(self, pairs: DataFrame) -> None:
        """Verify (``a``, ``b``) pairs and merge matching components. Salts the join on centre ``a`` to handle skew."""
        pairs = self.work.keep(pairs.select("a", "b").distinct())
        if pairs.isEmpty():
            return
        joined = salted_join(pairs, self.sets.toDF("a", "left"), ["a"], 500).join(
            self.sets.toDF("b", "right"), "b"
        )
        overlap = F.inline(
            F.array(
                F.struct(
                    F.size(F.array_intersect("left", "right"))
                    .cast("long")
                    .alias("overlap")
                )
            )
        )
        sizes = joined.select(
            "a", "b", F.size("left").alias("m"), F.size("right").alias("n"), overlap
        )
        edges = self.work.keep(
            sizes.filter(
                self.suffices(F.col("overlap"), F.col("m"), F.col("n"))
            ).select("a", "b")
        )
        if not edges.isEmpty():
            self.components = connected_components(
                edges.union(self.components), store=self.work.keep
            )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the current ``component`` of each row's ``node``."""
        return df.join(self.components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )

    def unsettled(self, members: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Return members of buckets that span multiple components, with their component and bucket aggregates."""
        members = self.labelled(members)
        buckets = members.groupBy("bucket").agg(
            (F.min("component") < F.max("component")).alias("mixed"), *agg_exprs
        )
        return members.join(
            self.work.keep(buckets.filter("mixed").drop("mixed")), "bucket"
        )


def _get_prefix_shingles(
    workspace: Workspace, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each node's prefix shingles as ``bucket``: those that could be the rarest one shared with a match.

    ``rest`` is the suffix length from that shingle onward. ``slack`` is ``rest`` minus the overlap required to match a
    set of equal size, scaled to an integer. In a matching pair, at least one set has non-negative slack at their
    rarest common shingle.
    """
    postings = sets.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("bucket"),
    )
    shared_shingles = workspace.keep(
        postings.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    suffix_len = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), F.desc("bucket")))
        .cast("long")
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    slack = F.col("rest") * (numerator + denominator) - F.col("size") * 2 * numerator
    return (
        postings.join(shared_shingles, "bucket")
        .withColumn("rest", suffix_len)
        .filter(F.col("rest") * denominator >= F.col("size") * numerator)
        .select("bucket", "node", "size", "rest", slack.alias("slack"))
    )


def _link_remaining_components(linker: _ComponentLinker, nodes: DataFrame) -> None:
    """Find all remaining cross-component edges among ``nodes`` and merge their components."""
    workspace = linker.work
    fields = ("node", "component", "size", "rest", "slack")
    prefixes = workspace.keep(
        _get_prefix_shingles(
            workspace, linker.sets.join(nodes, "node", "left_semi"), linker.threshold
        )
    )

    def link_candidates(df: DataFrame) -> None:
        unlinked = F.col("component") != F.col("other.component")
        can_match = linker.suffices(
            F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
        )
        linker.link(
            df.filter(unlinked & can_match).select(
                F.col("other.node").alias("a"), F.col("node").alias("b")
            )
        )

    def pair_with_centres() -> DataFrame:
        """Return members that could match their bucket's centre (its highest-slack member), attached as ``other``."""
        centre = F.max_by(F.struct(*fields), F.struct("slack", "node")).alias("other")
        return workspace.keep(
            linker.unsettled(prefixes, centre).filter(
                F.col("slack") + F.col("other.slack") >= 0
            )
        )

    members = pair_with_centres()
    previous_components = linker.components
    link_candidates(members)
    if linker.components is not previous_components:
        members = pair_with_centres()
    # Each node still outside the centre's component becomes a centre for its own candidate matches.
    members = members.filter(F.col("node") != F.col("other.node"))
    unmatched = members.filter(F.col("component") != F.col("other.component"))
    unmatched = unmatched.select("bucket", F.struct(*fields).alias("other"))
    members = members.drop("other").withColumn("roomy", F.col("slack") >= 0)
    slack_key = F.explode(
        F.when(F.col("other.slack") >= 0, F.lit([True, False])).otherwise(F.lit([True]))
    )
    link_candidates(
        tiled_join(
            workspace,
            members,
            unmatched.select("bucket", "other", slack_key.alias("roomy")),
            ["bucket", "roomy"],
            500,
        )
    )


def _assign_components(
    workspace: Workspace,
    documents: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    """Return each row's key (``doc_id``, ``text_hash``), ``n_shingles`` and ``first``, its component's minimum key."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sketcher = MinHashSketcher(
        shingle_words, compute_rows_per_band(threshold, miss_rate)
    )
    texts = documents.select("doc_id", "text")
    schema = f"{FINGERPRINT_FIELD}, n_shingles long, buckets array<long>"
    hashed = texts.withColumn("text_hash", text_hash())
    sketches = with_row_id(
        workspace, annotate(hashed, sketcher.sketch, schema, ["doc_id", "text_hash"])
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    nodes = workspace.keep(
        sketches.filter(is_linkable)
        .groupBy("fingerprint")
        .agg(
            F.min("_row").alias("node"),
            F.min(F.struct("doc_id", "text_hash")).alias("first"),
        )
    )

    representatives = sketches.select(F.col("_row").alias("node"), "buckets").join(
        nodes, "node", "left_semi"
    )
    postings = representatives.select("node", F.explode("buckets").alias("bucket"))
    centres = postings.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.max("node").alias("last")
    )
    centres = workspace.keep(
        centres.filter(F.col("centre") < F.col("last")).drop("last")
    )
    members = workspace.keep(postings.join(centres, "bucket"))
    leaves = members.filter(F.col("node") != F.col("centre"))

    # Re-read only the documents that share a bucket to compute their full shingle sets.
    candidate_keys = workspace.keep(
        nodes.join(members, "node", "left_semi").select("node", "first.*")
    )
    candidates = filter_documents_by_keys(
        texts, candidate_keys, "left_semi"
    ).withColumn("text_hash", text_hash())
    sets = annotate(
        candidates,
        sketcher.shingle_sets,
        f"{FINGERPRINT_FIELD}, shingles array<long>",
        ["doc_id", "text_hash"],
    )
    sets = sets.join(
        broadcast_if_small(candidate_keys), ["doc_id", "text_hash"]
    ).select("node", "shingles")
    linker = _ComponentLinker(
        workspace,
        workspace.keep(sets.dropDuplicates(["node"])),
        Fraction(str(threshold)),
    )

    linker.link(leaves.select(F.col("centre").alias("a"), F.col("node").alias("b")))
    unresolved_nodes = workspace.keep(
        linker.unsettled(leaves).select("node").distinct()
    )
    if not unresolved_nodes.isEmpty():
        _link_remaining_components(linker, unresolved_nodes)

    min_keys = workspace.keep(
        linker.components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first").alias("least"))
    )
    canonical_keys = linker.labelled(nodes).join(min_keys, "component", "left")
    canonical_keys = canonical_keys.select(
        "fingerprint", F.coalesce("least", "first").alias("first")
    )
    rows = sketches.select("doc_id", "text_hash", "n_shingles", "fingerprint")
    singletons = rows.filter(~is_linkable).withColumn(
        "first", F.struct("doc_id", "text_hash")
    )
    return (
        rows.filter(is_linkable)
        .join(canonical_keys, "fingerprint")
        .unionByName(singletons)
        .drop("fingerprint")
    )


def components(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in its component) and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingles are its distinct n-grams of ``shingle_words``
    words, or the whole word sequence if it is shorter. Documents are linked if their Jaccard similarity is at least
    ``threshold``. There are no false positives, and the LSH bands are sized for a false negative rate of about
    ``miss_rate`` at the threshold.

    Rows with no words or a null ID are never linked and are always kept. Rows that share an ID are treated as separate
    documents, each with its own output row. Other columns are ignored, and empty input returns no rows.
    """
    with Workspace(documents.sparkSession) as workspace:
        assignments = _assign_components(
            workspace, documents, threshold, shingle_words, miss_rate
        )
        min_doc_id = F.col("first.doc_id")
        is_kept = F.col("doc_id").eqNullSafe(min_doc_id).alias("kept")
        return materialized(
            assignments.select(
                "doc_id", "n_shingles", min_doc_id.alias("component_id"), is_kept
            )
        )


def deduplicate(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Remove near duplicates, keeping one row with the minimum ID from each of the ``components``.

    All columns are preserved. Rows with the same ID and text are deduplicated even if they have no words or a null ID.
    """
    key_cols = ["doc_id", "text_hash"]
    with Workspace(documents.sparkSession) as workspace:
        assignments = _assign_components(
            workspace, documents, threshold, shingle_words, miss_rate
        )
        key_counts = assignments.groupBy(
            *key_cols, (F.struct(*key_cols) == F.col("first")).alias("stays")
        ).count()
        duplicates = materialized(
            key_counts.filter(~F.col("stays") | (F.col("count") > 1))
        )
    unique_df = filter_documents_by_keys(documents, duplicates, "left_anti")
    retained_keys = duplicates.filter("stays")
    if retained_keys.isEmpty():
        return unique_df
    repeated_df = filter_documents_by_keys(documents, retained_keys, "left_semi")
    repeated_df = repeated_df.select(
        F.struct("doc_id", text_hash()).alias("key"), F.struct("*").alias("row")
    )
    return unique_df.union(repeated_df.dropDuplicates(["key"]).select("row.*"))
