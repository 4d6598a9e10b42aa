"""An exact self-join of documents on the Jaccard similarity of their five-word shingles."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log

from meterhouse.llm.frames import (
    Workspace,
    broadcast_if_small,
    select_texts_with_id,
    deduplicate_by_id,
)
from meterhouse.llm.shared_keys import SharedKeys, find_shared_keys
from meterhouse.llm.shingles import Passages, TokenizedTexts
from meterhouse.llm.tiles import Jaccard, find_similarity_components
from meterhouse.sources.storage import materialize

_BITMAP_BITS = 1024
_SHINGLES_PER_BYTE = 1 / 6


def jaccard_components(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Find the connected components of the similarity graph, with no missed or estimated edges.

    Each document is represented by its distinct five-word shingles, with A-Z lowercased; a shorter
    text is a single shingle. Two documents share an edge if their Jaccard similarity is at least
    ``similarity``. Shingles are compared by 64-bit hash. Candidate pairs come from the size-banded
    tiles (:mod:`meterhouse.llm.tiles`) of each document's rarest shingles, so boilerplate does not
    generate candidates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its component) and ``component_size``. A text that is null or has no words has an empty shingle
    set and no edges. Rows are deduplicated by id, keeping the maximum text. Rows with a null id
    cannot be referenced and are dropped. Other columns are ignored.
    """
    jaccard = Jaccard.of(similarity)
    texts = select_texts_with_id(deduplicate_by_id(documents.select("doc_id", "text")))
    with Workspace(documents.sparkSession) as workspace:
        shared_keys = find_shared_keys(
            workspace, texts, _compute_shingle_keys, _SHINGLES_PER_BYTE, totals=True
        )
        candidates = workspace.store(_select_prefix_groups(shared_keys, jaccard))
        components = find_similarity_components(
            workspace,
            texts,
            candidates,
            TokenizedTexts.whole_texts,
            jaccard,
            _BITMAP_BITS,
        )
        result = (
            texts.join(shared_keys.totals.drop("part"), "doc_id", "left")
            .join(components, "doc_id", "left")
            .select(
                "doc_id",
                coalesce("n_keys", lit(0)).alias("n_shingles"),
                coalesce("first.doc_id", "doc_id").alias("component_id"),
                coalesce("class_size", lit(1)).alias("component_size"),
            )
        )
        return materialize(result, "components")


def drop_near_duplicates(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Keep the row with the minimum id in each component, plus all rows with a null id."""
    documents = deduplicate_by_id(documents)
    components = jaccard_components(documents, similarity)
    duplicates = broadcast_if_small(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "anti"
    )


def _compute_shingle_keys(
    words: TokenizedTexts,
) -> tuple[Passages, np.ndarray, np.ndarray]:
    passages = words.whole_texts()
    shingles, offsets = words.sets_of(passages)
    return passages, shingles, np.diff(offsets)


def _select_prefix_groups(shared_keys: SharedKeys, jaccard: Jaccard) -> DataFrame:
    """Apply prefix filtering to select the shingle groups that can yield candidate pairs.

    With shingles ordered by ascending frequency, a document's ``reach`` at the first shared shingle
    is an upper bound on the pair's overlap. A match requires an overlap of at least the threshold
    times each set's size. Most documents have too many unique shingles for that and are pruned.
    """
    doc_window = Window.partitionBy("doc_id", "part")
    suffix_window = doc_window.orderBy(desc("frequency"), "group")
    numerator, denominator = jaccard.threshold.as_integer_ratio()
    log_frequency_sum = F.sum(col("n") * log("frequency")).over(doc_window)
    return (
        shared_keys.groups.join(shared_keys.totals, ["doc_id", "part"])
        .withColumn("reach", F.sum("n").over(suffix_window))
        .withColumn("centrality", log_frequency_sum / col("n_keys"))
        .filter(col("reach") * denominator >= col("n_keys") * numerator)
        .select("doc_id", "part", "group", "reach", "centrality")
    )
