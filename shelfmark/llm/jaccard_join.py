"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

Similar sets share a prefix token under every global ordering. Candidate pairs are generated from the token buckets
of the first ordering, filtered by the prefixes of the remaining orderings, and then verified by set intersection.

A cluster of near-duplicates would generate a quadratic number of pairs in its buckets. To avoid this, sets with the
same digest (see ``shingle_sets``) are collapsed into one node, each bucket's members are first compared with a single
hub, and later passes only consider pairs that are not yet connected. Positional and bitmap filters (Sandes et al.,
2020) give cheap upper bounds on overlap, which prune pairs early in clusters just below the threshold. The connected
components match those of the full join exactly, barring collisions of the 64-bit shingle hashes.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    xxhash64,
)

from shelfmark.functions.sql import columns
from shelfmark.llm.components import connected_components
from shelfmark.llm.corpus import keyed_rows
from shelfmark.llm.shingle_sets import BITMAP_WORDS, SimilarityConfig, profile_documents
from shelfmark.llm.workspace import Workspace, materialize_result, workspace
from shelfmark.operators.joins import tiled_join

DEFAULT_SIMILARITY = SimilarityConfig()

_NEW_HUB_PAIR_THRESHOLD = 64


def similarity_classes(
    documents: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters lowercased.
    A shorter text forms a single shingle. ``component_id`` is the smallest id in the document's connected component,
    including its own. Null or blank texts have no shingles and are never linked, even to duplicates of the same row.
    All other duplicate rows are clustered together. Empty input returns no rows.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. This verifies every pair
    of distinct near-duplicates, so its cost is quadratic in the cluster size.
    """
    return _compute_similarity_classes(documents, config, count_links).drop(
        "doc", "first_doc"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_classes`` cluster. Rows with blank text are all kept.

    Duplicates of the retained row are first dropped map-side, so they are never all shuffled to a single task.
    """
    clusters = _compute_similarity_classes(documents, config, count_links=False).filter(
        "component_size > 1"
    )
    keyed_docs = keyed_rows(documents)
    singletons = keyed_docs.join(clusters.select("doc").distinct(), "doc", "left_anti")
    representatives = keyed_docs.join(
        clusters.filter("doc = first_doc").select("doc").distinct(), "doc", "left_semi"
    )
    return singletons.union(representatives.dropDuplicates(["doc"])).select("row.*")


def _compute_similarity_classes(
    documents: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    with workspace(documents.sparkSession, "jaccard") as work:
        profiles = profile_documents(work, documents, config)
        first_doc = F.min(struct("doc", "doc_id")).alias("first")
        digest_groups = profiles.groupBy("digest")
        nodes = work.store(
            digest_groups.agg(
                F.min("member").alias("node"), F.count("*").alias("n"), first_doc
            )
        )
        self_join = _SimilarityJoin(
            work, profiles.withColumnRenamed("member", "node"), nodes, config.percent
        )
        links = self_join.all_links() if count_links else None
        roots = (
            connected_components(work, links) if count_links else self_join.components()
        )

        nodes = nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        totals = nodes.groupBy("root").agg(
            *columns("min(first) AS head", "sum(n) AS total", "count(*) AS n_nodes")
        )
        nodes = nodes.join(work.store(totals), "root")
        if count_links:
            nodes = nodes.join(_count_linked_rows(links, nodes), "node", "left")
        # Same-digest sets below the similarity threshold stay separate, unless a link to another node connects them.
        meets_threshold = f"size > 0 AND {100 + config.percent} * n_shared >= {2 * config.percent} * size"
        is_connected = f"{meets_threshold} OR n_nodes > 1"
        clusters = profiles.join(nodes, "digest").selectExpr(
            "doc",
            "head.doc AS first_doc",
            "doc_id",
            "size AS n_shingles",
            f"IF({is_connected}, head.doc_id, doc_id) AS component_id",
            f"IF({is_connected}, total, 1) AS component_size",
            *[f"IF({meets_threshold}, n - 1, 0) + coalesce(linked, 0) AS n_links"]
            * count_links,
        )
        return materialize_result(clusters, "similarity-classes")


def _count_linked_rows(links: DataFrame, nodes: DataFrame) -> DataFrame:
    symmetric_links = links.selectExpr(
        "stack(2, node, other_node, other_node, node) AS (node, other_node)"
    )
    row_counts = nodes.selectExpr("node AS other_node", "n")
    return (
        symmetric_links.join(row_counts, "other_node")
        .groupBy("node")
        .agg(F.sum("n").alias("linked"))
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "token" else f"other_{name}" for name in df.columns)
    )


class _SimilarityJoin:
    """Find similarity links between nodes, where each node represents all shingle sets with the same digest.

    A posting is an inverted index entry for one prefix ``token`` of a ``node``. It carries the set's ``size``, the
    number of shingles from that token onwards (``remain``) and the ``root`` of the node's current component.
    """

    def __init__(
        self, work: Workspace, shingle_sets: DataFrame, nodes: DataFrame, percent: int
    ):
        self._work, self._percent = work, percent
        self._sets = shingle_sets.filter("size(prefix) > 0")
        prefixes = self._sets.select("node", "size", "n_shared", "bitmap", "prefix")
        postings = prefixes.join(nodes, "node", "left_semi").select(
            "*", posexplode("prefix").alias("at", "token")
        )
        self._postings = work.store(
            postings.selectExpr("* EXCEPT (prefix, at)", "n_shared - at AS remain")
        )

    def all_links(self) -> DataFrame:
        postings = self._postings.withColumn("root", col("node"))
        return self._work.store(self._verified(self._pairs(postings, postings)))

    def components(self) -> DataFrame:
        postings = self._postings.withColumn("root", col("node"))
        # Initial hubs are the members with the fewest shingles rarer than the token, as they are cluster centres.
        roots = connected_components(
            self._work, self._hub_links(postings, expr("size - remain"))
        )
        prev_n_pairs = float("inf")
        for iteration in count():
            postings, n_postings, n_pairs = self._undecided(postings, roots)
            if (
                n_pairs <= _NEW_HUB_PAIR_THRESHOLD * n_postings
                or n_pairs > 0.9 * prev_n_pairs
            ):
                break
            prev_n_pairs = n_pairs
            minority_first = struct(
                "in_majority",
                ~self._can_lead(),
                xxhash64("token", "node", lit(iteration)),
            )
            roots = self._merged(roots, self._hub_links(postings, minority_first))
        if not n_pairs:
            return roots
        majority = postings.filter("in_majority")
        minority = postings.filter("NOT in_majority")
        return self._merged(
            roots,
            self._verified(
                self._pairs(minority, postings).union(self._pairs(majority, minority))
            ),
        )

    def _merged(self, roots: DataFrame, links: DataFrame) -> DataFrame:
        links = self._work.store(links)
        return (
            roots
            if links.isEmpty()
            else connected_components(self._work, roots.union(links))
        )

    def _hub_links(self, postings: DataFrame, sort_key: Column) -> DataFrame:
        hub_agg = F.min(struct(sort_key.alias("preference"), *postings.columns))
        hubs = (
            postings.groupBy("token")
            .agg(hub_agg.alias("hub"), F.count("*").alias("members"))
            .filter("members > 1")
        )
        hubs = self._work.store(hubs.select("hub.*").drop("preference"))
        return self._verified(postings.join(_with_other_prefix(hubs), "token"))

    def _undecided(
        self, postings: DataFrame, roots: DataFrame
    ) -> tuple[DataFrame, int, float]:
        """Find the buckets that could still link two components.

        Return their postings, the posting count and the number of cross-component pairs. ``in_majority`` flags the
        postings in each bucket's largest component.
        """
        labelled = postings.drop("root", "in_majority").join(roots, "node", "left")
        labelled = labelled.withColumn("root", coalesce("root", "node"))
        counts = labelled.groupBy("token", "root").agg(
            F.count("*").alias("n"), F.max(self._can_lead()).alias("leads")
        )
        buckets = counts.groupBy("token").agg(
            max_by("root", "n").alias("majority"),
            F.sum("n").alias("members"),
            expr("(pow(sum(n), 2) - sum(pow(n, 2))) / 2").alias("pairs"),
            expr("count(*) > 1 AND max(leads)").alias("open"),
        )
        buckets = self._work.store(buckets.filter("open"))
        n_postings, n_pairs = buckets.agg(F.sum("members"), F.sum("pairs")).first()
        if not n_postings:
            return postings, 0, 0
        labelled = labelled.join(buckets, "token").selectExpr(
            *labelled.columns, "root = majority AS in_majority"
        )
        return self._work.store(labelled), n_postings, n_pairs

    def _can_lead(self) -> Column:
        """Check whether the token is early enough to be the first shared token in the smaller set of a linked pair."""
        return col("remain") * (100 + self._percent) >= 2 * self._percent * col("size")

    def _pairs(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        pairs = tiled_join(
            smaller.filter(self._can_lead()), _with_other_prefix(larger), ["token"]
        )
        return pairs.filter(
            "size < other_size OR size = other_size AND node < other_node"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter posting pairs that share a token to links (``node``, ``other_node``) meeting the Jaccard threshold."""

        def threshold_predicate(overlap_expr: str) -> str:
            return f"{100 + self._percent}L * {overlap_expr} >= {self._percent} * (size + other_size)"

        def join_set_columns(candidates: DataFrame, *col_names: str) -> DataFrame:
            shingle_sets = self._sets.select("node", *col_names)
            return candidates.join(shingle_sets, "node").join(
                _with_other_prefix(shingle_sets), "other_node"
            )

        # Each differing bit implies at least one shingle in the symmetric difference of the two sets.
        hamming_distance = " + ".join(
            f"bit_count(bitmap[{i}] ^ other_bitmap[{i}])" for i in range(BITMAP_WORDS)
        )
        overlap_bounds = (
            "least(remain, other_remain)",
            f"((n_shared + other_n_shared - ({hamming_distance})) DIV 2)",
        )
        candidates = pairs.filter(
            " AND ".join(
                ["root != other_root", *map(threshold_predicate, overlap_bounds)]
            )
        )
        endpoints = least("node", "other_node").alias("node"), greatest(
            "node", "other_node"
        ).alias("other_node")
        prefix_filter = "forall(zip_with(filters, other_filters, (a, b) -> arrays_overlap(a, b)), shares -> shares)"
        candidates = join_set_columns(
            candidates.select(*endpoints).distinct(), "filters"
        ).filter(prefix_filter)
        candidates = join_set_columns(
            candidates.select("node", "other_node"), "size", "shared"
        )
        return candidates.filter(
            threshold_predicate("size(array_intersect(shared, other_shared))")
        ).select("node", "other_node")
