"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., 2017).

The global shingle order is partitioned into fragments, and every set is split accordingly. A pair's overlap is counted
per fragment, and the partial overlaps are summed. Candidate pairs are pruned by filters with no false negatives:

1. Documents with identical sets form an equivalence *class*, which enters the join as a single *node*.
2. A node whose head shares too few shingles with all other heads combined cannot have a match.
3. Matching nodes share one of their rarest shingles, early enough in both sets to still reach the required overlap.
4. The sketches of matching nodes are within a small Hamming distance.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from cohortcast.llm.components import connected_components
from cohortcast.llm.relational import join_spread, packed, unpack_rows
from cohortcast.llm.shingle_sets import (
    SKETCH_WORDS,
    SimilarityConfig,
    shingle_set_fragments,
    shingle_set_profile,
)
from cohortcast.llm.workspace import Workspace, materialize_to_parquet
from cohortcast.operators.relational import (
    filter_bloom_matches,
    filter_bloom_misses,
    union_by_name,
)

# A shingle in more nodes than this is a hot key, and is excluded from the direct self-join.
_HOT_KEY_THRESHOLD = 8
# For a hot key, each task compares at most about this many nodes with as many others.
_BLOCK = 2048
_PROBES_PER_NODE = 2
# The key and a hash of the text distinguish rows even when keys are duplicated.
_ROW_KEYS = ["id", "version"]


def similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of similar classes, and the class membership of every document.

    The pairs have `left_class`, `right_class`, `overlap` and `jaccard`. The members have the key, `n_shingles` and
    `class_id`, the smallest key with the same shingle set. Edge cases are handled as in `similarity_components`.
    """
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        join = _JaccardJoin(documents, similarity, key, text, workspace)
        edges = join.all_links()
        for side, other in (("left", "right"), ("right", "left")):
            class_ids = join.classes.selectExpr(
                f"node AS {side}", f"class_id AS {side}_id"
            )
            edges = join_spread(edges, class_ids, [side], [other])
        class_pairs = edges.selectExpr(
            "least(left_id, right_id) AS left_class",
            "greatest(left_id, right_id) AS right_class",
            "overlap",
            "jaccard",
        )
        members = join.members_with(join.classes).select(
            col("id").alias(key), "n_shingles", "class_id"
        )
        return materialize_to_parquet(
            class_pairs, "similar-pairs"
        ), materialize_to_parquet(members, "similar-classes")


def similarity_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer key, `n_shingles`, `class_id` and `component_id` (the component's smallest key).

    A component contains all documents transitively connected by similarity edges. Pairs already known to be in the
    same component are skipped, which avoids quadratic cost on large groups of near-duplicates.

    Null and blank texts have no shingles and match nothing. Rows with a null key also match nothing and get null ids.
    Each row is compared by its own text, even with duplicate keys. Other columns are not read, and empty input yields
    empty output.
    """
    return (
        _compute_components(documents, similarity, key, text)
        .withColumnRenamed("id", key)
        .drop("version")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row, with the smallest key, from each of the `similarity_components`. Null keys are kept."""
    components = _compute_components(documents, similarity, key, text).filter(
        "id IS NOT NULL"
    )
    keep_flags = components.groupBy(*_ROW_KEYS).agg(
        expr("bool_and(id = component_id) AS stays"), F.count("*").alias("rows")
    )
    duplicates = materialize_to_parquet(
        keep_flags.filter("NOT stays OR rows > 1"), "near-duplicates"
    )
    rows = packed(documents, id=col(key).cast("long"), version=xxhash64(text))
    candidates = (
        filter_bloom_matches(rows, duplicates, _ROW_KEYS)
        .join(duplicates.hint("merge"), _ROW_KEYS, "left")
        .filter("stays IS NOT FALSE")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_ROW_KEYS).orderBy(to_json("row"))
    )
    deduplicated = candidates.withColumn("copy", row_number).filter("copy = 1")
    return unpack_rows(filter_bloom_misses(rows, duplicates, _ROW_KEYS)).union(
        unpack_rows(deduplicated)
    )


def _compute_components(
    documents: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        join = _JaccardJoin(documents, similarity, key, text, workspace)
        connected = workspace.table(
            join.components().join(join.classes.select("node", "class_id"), "node")
        )
        min_ids = connected.groupBy("component").agg(
            F.min("class_id").alias("lowest"), F.count("*").alias("nodes")
        )
        labels = join_spread(
            connected, min_ids, ["component"], ["node"], counts="nodes"
        ).select("node", "lowest")
        members = join.members_with(
            workspace.table(join.classes.join(labels, "node", "left"))
        )
        component_id = coalesce("lowest", "class_id").alias("component_id")
        return materialize_to_parquet(
            members.select("id", "n_shingles", "class_id", component_id, "version"),
            "similar-components",
        )


class _JaccardJoin:
    """The intermediate tables of a Jaccard self-join, used to find all edges or just enough to build the components."""

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig,
        key: str,
        text: str,
        workspace: Workspace,
    ):
        self._work = workspace
        self._top, self._bottom = similarity.ratio.as_integer_ratio()
        texts = documents.select(col(key).cast("long"), xxhash64(text), text).toDF(
            "id", "version", "text"
        )

        profiles = workspace.table(
            texts.withColumn("set", shingle_set_profile("text", similarity)).select(
                "id", "version", "set.*"
            )
        )
        classes = (
            profiles.filter("id IS NOT NULL AND size > 0")
            .groupBy("digest", "size", "least_shared")
            .agg(
                F.min(struct("id", "version")).alias("first"),
                F.count("*").alias("copies"),
                first("head").alias("head"),
            )
        )
        classes = workspace.table(
            classes.withColumn("node", monotonically_increasing_id())
        )
        self._members = workspace.table(
            profiles.select("id", "version", "size", "digest")
        )
        self.classes = workspace.table(
            classes.selectExpr("node", "digest", "copies", "first.id AS class_id")
        )
        workspace.discard(profiles)
        candidates = workspace.table(self._suspects(classes))
        workspace.discard(classes)

        representatives = (
            filter_bloom_matches(texts, candidates, _ROW_KEYS)
            .join(candidates, _ROW_KEYS)
            .dropDuplicates(_ROW_KEYS)
        )
        sets = workspace.table(
            representatives.withColumn(
                "set", shingle_set_fragments("text", similarity)
            ).select("node", "size", "set.*")
        )
        self._segments = sets.select(
            "node", "size", posexplode("segments").alias("fragment", "shingles")
        )
        self._sketches = sets.select("node", "size", "sketch")
        self._prefixes = workspace.table(self._rarest_shingles())

    def members_with(self, classes: DataFrame) -> DataFrame:
        """Join every document to its class. A document without a class becomes a singleton class."""
        members = self._members.withColumnRenamed("size", "n_shingles")
        has_class = expr("id IS NOT NULL AND n_shingles > 0")
        joined = join_spread(
            members.filter(has_class), classes, ["digest"], ["id"], counts="copies"
        )
        singletons = members.filter(~has_class).withColumn("class_id", col("id"))
        return joined.unionByName(singletons, allowMissingColumns=True)

    def all_links(self) -> DataFrame:
        nodes = self._sketches.withColumn("component", col("node"))
        return self._remaining_links(self._crowds(nodes)[0], nodes)

    def components(self) -> DataFrame:
        """Return the connected component of each node that has an edge.

        Nodes with hot keys first probe a few likely matches each, repeating as long as that halves the number of
        cross-component pairs. All remaining cross-component pairs are then checked.
        """
        nodes = self._sketches.withColumn("component", col("node"))
        edges = []
        previous_pairs = float("inf")
        for seed in count():
            members, hot_keys = self._crowds(nodes)
            remaining_pairs, n_members = hot_keys.selectExpr(
                "sum(double(outsiders) * members)", "sum(members)"
            ).first()
            if (
                not remaining_pairs
                or remaining_pairs <= _HOT_KEY_THRESHOLD * n_members
                or 2 * remaining_pairs > previous_pairs
            ):
                break
            edges.append(self._links(self._probes(members, nodes, seed)))
            labelled = self._sketches.join(
                connected_components(union_by_name(edges), self._work), "node", "left"
            )
            nodes = self._work.table(
                labelled.withColumn("component", coalesce("component", "node"))
            )
            previous_pairs = remaining_pairs
        return connected_components(
            union_by_name([*edges, self._remaining_links(members, nodes)]), self._work
        )

    def _remaining_links(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return all edges between different components."""
        return self._links(
            self._plausible(
                self._sparse_pairs().union(self._crowd_pairs(members)), nodes
            )
        )

    @staticmethod
    def _suspects(classes: DataFrame) -> DataFrame:
        """Return the candidate nodes that may have a match, each with its representative document."""
        by_shingle = classes.select("node", explode("head").alias("shingle")).groupBy(
            "shingle"
        )
        unshared = by_shingle.agg(
            F.min("node").alias("node"), F.count("*").alias("holders")
        ).filter("holders = 1")
        heads = classes.select(
            "node",
            "size",
            "first.*",
            (size("head") - col("least_shared")).alias("may_lack"),
        )
        with_counts = heads.join(unshared.groupBy("node").count(), "node", "left")
        return with_counts.filter(zeroifnull("count") <= col("may_lack")).select(
            "node", "size", "id", "version"
        )

    def _rarest_shingles(self) -> DataFrame:
        """Return each node's prefix: its rarest shared shingles with enough `room` to reach the threshold.

        `room` counts the shingle itself and all of the node's more frequent shingles.
        """
        postings = self._segments.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        shared = self._work.table(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            desc("holders"), "shingle"
        )
        ranked = join_spread(postings, shared, ["shingle"], ["node"], counts="holders")
        ranked = ranked.withColumn(
            "room", F.row_number().over(frequency_window).cast("long")
        )
        return ranked.filter(col("room") * self._bottom >= col("size") * self._top)

    def _reaches_threshold(self, overlap: Column, total_size: Column) -> Column:
        return overlap * (self._top + self._bottom) >= total_size * self._top

    def _leaves_room(self) -> Column:
        """Build the positional filter: `room` at the rarest shingle shared by `a` and `b` bounds their overlap."""
        return self._reaches_threshold(
            least("a.room", "b.room"), col("a.size") + col("b.size")
        )

    def _sketches_agree(self) -> Column:
        total_size = col("a.size") + col("b.size")
        return self._reaches_threshold(
            least(shiftright(total_size - _hamming_distance(), 1), "a.size", "b.size"),
            total_size,
        )

    def _sparse_pairs(self) -> DataFrame:
        sparse = self._prefixes.filter(col("holders") <= _HOT_KEY_THRESHOLD)
        pairs = (
            sparse.alias("a")
            .join(sparse.alias("b"), "shingle")
            .filter("a.node < b.node")
        )
        return pairs.filter(self._leaves_room()).selectExpr(
            "a.node AS left", "b.node AS right"
        )

    def _crowds(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the member nodes of hot keys that span components, and those keys with their largest component."""
        hot_prefixes = self._prefixes.filter(
            col("holders") > _HOT_KEY_THRESHOLD
        ).select("shingle", "node", "room")
        members = self._work.table(
            hot_prefixes.join(nodes.select("node", "component"), "node")
        )
        hot_keys = (
            members.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("members"),
                max_by("component", "count").alias("leader"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
            )
        )
        hot_keys = self._work.table(hot_keys.filter("outsiders > 0"))
        return (
            self._work.table(
                join_spread(members, hot_keys, ["shingle"], ["node"], counts="members")
            ),
            hot_keys,
        )

    def _probes(self, members: DataFrame, nodes: DataFrame, seed: int) -> DataFrame:
        """Pair each member with its nearest pivots. A hot key's pivots are its most typical member and a random one."""
        typical_pivot = max_by(
            "node", col("room") * (1 << 20) + pmod(xxhash64("node"), lit(1 << 20))
        )
        random_pivot = min_by("node", xxhash64("node", "shingle", lit(seed)))
        pivots = members.groupBy("shingle").agg(
            array(typical_pivot, random_pivot).alias("pivots"),
            F.count("*").alias("held"),
        )
        joined = join_spread(members, pivots, ["shingle"], ["node"], counts="held")
        candidates = self._plausible(
            joined.selectExpr("node AS left", "explode(pivots) AS right"), nodes
        )
        rank = F.row_number().over(
            Window.partitionBy("left").orderBy("distance", "right")
        )
        return candidates.withColumn("rank", rank).filter(
            col("rank") <= _PROBES_PER_NODE
        )

    def _crowd_pairs(self, members: DataFrame) -> DataFrame:
        """Compare the nodes outside a hot key's largest component with all its members, in a grid of bounded blocks."""
        n_rows = ceil(col("outsiders") / _BLOCK)
        n_columns = ceil(col("members") / _BLOCK)
        with_sketches = members.join(self._sketches, "node")
        outside_largest = with_sketches.filter("component != leader").withColumn(
            "row", pmod(xxhash64("node"), n_rows)
        )
        outside_largest = outside_largest.withColumn(
            "column", explode(sequence(lit(0), n_columns - 1))
        )
        all_members = with_sketches.withColumn(
            "column", pmod(xxhash64("node"), n_columns)
        )
        all_members = all_members.withColumn(
            "row", explode(sequence(lit(0), n_rows - 1))
        )
        return (
            outside_largest.alias("a")
            .join(all_members.alias("b").hint("merge"), ["shingle", "row", "column"])
            .filter(
                "a.component != b.component AND (b.component = b.leader OR a.node < b.node)"
            )
            .filter(self._leaves_room() & self._sketches_agree())
            .selectExpr(
                "least(a.node, b.node) AS left", "greatest(a.node, b.node) AS right"
            )
        )

    def _plausible(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the distinct cross-component pairs that pass the sketch filter."""
        pairs = self._work.table(pairs.distinct())
        for side, other, alias in (("left", "right", "a"), ("right", "left", "b")):
            node_attributes = nodes.select(
                col("node").alias(side),
                struct("size", "sketch", "component").alias(alias),
            )
            pairs = join_spread(pairs, node_attributes, [side], [other])
        candidates = pairs.filter("a.component != b.component").filter(
            self._sketches_agree()
        )
        return candidates.select("left", "right", _hamming_distance().alias("distance"))

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and return the pairs that reach the similarity threshold."""
        pairs = self._work.table(pairs.select("left", "right"))
        left = filter_bloom_matches(
            self._segments.toDF("left", "left_size", "fragment", "ours"),
            pairs,
            ["left"],
        )
        right = filter_bloom_matches(
            self._segments.toDF("right", "right_size", "fragment", "theirs"),
            pairs,
            ["right"],
        )
        pairs_with_left = join_spread(pairs, left, ["left"], ["right"])
        partial_overlaps = join_spread(
            pairs_with_left, right, ["right", "fragment"], ["left"]
        ).selectExpr(
            "left",
            "right",
            "left_size + right_size AS total_size",
            "size(array_intersect(ours, theirs)) AS overlap",
        )
        overlaps = partial_overlaps.groupBy("left", "right", "total_size").agg(
            F.sum("overlap").alias("overlap")
        )
        edges = overlaps.filter(
            self._reaches_threshold(col("overlap"), col("total_size"))
        )
        return self._work.table(
            edges.selectExpr("*", "overlap / (total_size - overlap) AS jaccard").drop(
                "total_size"
            )
        )


def _hamming_distance() -> Column:
    """Return the number of bits that differ between the sketches of `a` and `b`."""
    return expr(
        " + ".join(
            f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
            for word in range(SKETCH_WORDS)
        )
    )
