"""Licence detection by TF-IDF cosine similarity and folder inheritance, in pure Spark SQL."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from meterhouse.llm import spans
from meterhouse.llm.frames import (
    Workspace,
    broadcast_if_small,
    let,
    create_literal_table,
    get_shuffle_partitions,
    spread,
)
from meterhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    TITLES,
    load_full_texts,
)
from meterhouse.sources.storage import escape_glob, materialize

UNKNOWN = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst))?$"
)
_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|\bCC[ 0-]|GPL"
)

# Matches consecutive comment lines, or any other single line.
_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;).*+\R?)++|^.++"

# Matches the opening and closing delimiters of docstrings and block comments.
_COMMENT_DELIMITER_PATTERN = (
    r"/\*|\*/|<!--|-->|\"{3}|'{3}|\(\*|\*\)|\{-|-\}|<#|#>|(?m:^=(?:begin|end|pod|cut))"
)
_PARAGRAPH_BREAK_PATTERN = rf"\n\s*\n|{_COMMENT_DELIMITER_PATTERN}"


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Load the built-in notices, headers and full texts as ``license`` and ``text`` columns."""
    rows = dict.fromkeys((*TEMPLATES, *load_full_texts().items()))
    return create_literal_table(spark, rows, "license: string, text: string")


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read additional templates, such as long licence texts, from files named ``LICENSE[.txt]``."""
    files = spark.read.text(escape_glob(str(folder)), wholetext=True)
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(name.alias("license"), col("value").alias("text"))


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.6
) -> DataFrame:
    """Detect the licence of each row of ``files`` (``doc_id``, ``repository``, ``path``, ``text``).

    Licence files (LICENSE, COPYING, etc.) are matched against the templates in full. In other
    files, every line, paragraph or comment containing a licensing keyword is matched, both alone
    and with its neighbours. The best match scoring at least ``min_cosine`` is the file's own
    licence. Many headers start with "All rights reserved", so it is only used as a fallback.

    A file without its own licence inherits from the nearest enclosing folder that has a licence
    file. An unmatched licence file is reported as ``NOASSERTION``, so a parent folder's licence
    never masks unknown terms.

    Returns one row per input row: ``doc_id``, ``repository``, ``path``, ``license``, ``cosine``,
    ``origin`` (``own``, ``inherited`` or ``none``) and ``license_path`` (the declaring file). Ties
    go to the licence whose name sorts last. A null text has no licence of its own, a null path
    inherits none, and a null repository is treated as a regular repository. Duplicate rows get
    identical results. Other columns are ignored.
    """
    spark = files.sparkSession
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    passages = when(is_license_file, array(coalesce("text", lit("")))).when(
        col("text").rlike(_KEYWORD_PATTERN), _extract_notices(col("text"))
    )
    with Workspace(spark) as workspace:
        scanned_files = spread(files).select(
            "doc_id",
            "repository",
            "path",
            _folder(col("repository"), col("path")).alias("folder"),
            is_license_file.alias("governs"),
            passages.alias("passages"),
            monotonically_increasing_id().alias("row"),
        )
        scanned_files = workspace.store(scanned_files)
        templates = load_builtin_templates(spark) if templates is None else templates
        file_licenses = workspace.store(
            _detect_file_licenses(workspace, scanned_files, templates, min_cosine)
        )
        folder_licenses = workspace.store(
            _resolve_folder_licenses(workspace, scanned_files, file_licenses)
        )
        origin = when(isnotnull("own"), "own").when(isnotnull("inherited"), "inherited")
        result = (
            scanned_files.join(file_licenses.select("row", "own"), "row", "left")
            .join(folder_licenses, "folder", "left")
            .withColumn("origin", origin.otherwise("none"))
            .withColumn("found", coalesce("own", "inherited"))
            .select("doc_id", "repository", "path", "origin", "found.*")
        )
        return materialize(result, "licenses")


def _folder(repository: Column, path: Column) -> Column:
    """Return an array of the repository followed by the folder names in the file's path."""
    names = split(regexp_replace(path, "[^/]*+$", ""), "/")
    return concat(array(repository), F.filter(names, lambda name: ~name.isin("", ".")))


def _extract_notices(text: Column) -> Column:
    """Extract the distinct passages that may contain a licence notice."""
    lines = regexp_extract_all(text, lit(_BLOCK_PATTERN), 0)
    paragraphs = F.filter(
        split(text, _PARAGRAPH_BREAK_PATTERN), lambda piece: piece.rlike(r"\S")
    )
    delimited = F.filter(
        split(text, _COMMENT_DELIMITER_PATTERN),
        lambda piece: piece.rlike(_KEYWORD_PATTERN),
    )
    contexts = (
        let(pieces, _extract_keyword_contexts) for pieces in (lines, paragraphs)
    )
    return array_distinct(concat(*contexts, delimited))


def _extract_keyword_contexts(pieces: Column) -> Column:
    """Extract candidate passages around the pieces that match a licensing keyword.

    Candidates are each matching piece, each run of consecutive matches, and the span from the first
    match to the last. A header may start or end without a keyword, so each candidate is also
    emitted with the previous piece, the next piece, and both.
    """

    def add_merged_spans(hits: Column) -> Column:
        full_span = spans.span(array_min(hits["start"]), array_max(hits["end"]))
        return spans.or_empty(
            when(size(hits) > 0, concat(hits, spans.merged(hits), array(full_span)))
        )

    def expand_context(span: Column) -> Column:
        starts = span["start"], greatest(span["start"] - 1, lit(0))
        ends = span["end"], span["end"] + 1
        slices = (
            F.slice(pieces, start + 1, end - start) for start in starts for end in ends
        )
        return array(*(array_join(passage, "\n") for passage in slices))

    hits = transform(
        pieces,
        lambda piece, i: when(piece.rlike(_KEYWORD_PATTERN), spans.span(i, i + 1)),
    )
    return flatten(
        transform(let(F.filter(hits, isnotnull), add_merged_spans), expand_context)
    )


def _detect_file_licenses(
    workspace: Workspace,
    scanned_files: DataFrame,
    templates: DataFrame,
    min_cosine: float,
) -> DataFrame:
    """Detect each file's own licence, deduplicating passages so that each is matched only once."""
    file_passages = scanned_files.withColumn("text", explode("passages")).withColumn(
        "id", md5("text")
    )
    passages = workspace.store(
        file_passages.select("id", "text").dropDuplicates(["id"])
    )
    matches = workspace.store(
        _find_best_matches(workspace, passages, templates, min_cosine)
    )
    detection = struct(
        coalesce("cosine", lit(0.0)).alias("cosine"),
        coalesce("license", lit(UNKNOWN)).alias("license"),
        col("path").alias("license_path"),
    )
    rank = struct(detection["license"] != ALL_RIGHTS_RESERVED, detection)
    return (
        file_passages.join(matches, "id", "left")
        .filter(col("governs") | col("license").isNotNull())
        .groupBy("row", "folder", "governs")
        .agg(max_by(detection, rank).alias("own"))
    )


def _tokenize(text: Column) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]++"), 0)


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each word unigram and bigram."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    words = _tokenize(col("text"))
    return (
        texts.select(*keys, explode(let(words, add_bigrams)).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _find_best_matches(
    workspace: Workspace, passages: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``id``, ``license`` and ``cosine`` for each passage's most similar template.

    Passages are joined to an inverted index of template terms. IDF is computed over the template
    licences, so a match does not depend on the other scanned files. Out-of-vocabulary terms get the
    minimum IDF of 1 and only lower the cosine similarity.
    """
    templates = templates.select("license", "text").dropna().distinct()
    templates = workspace.store(
        templates.withColumn("template", xxhash64("license", "text"))
    )
    vectors = workspace.store(
        _compute_term_frequencies(templates, "license", "template")
    )
    n_licenses = vectors.select("license").distinct().count()
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("license", "template")))
    inverted_index = workspace.store(
        vectors.withColumn("idf", 1 + log(n_licenses / doc_freq))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "weight")).alias("postings"))
    )
    inverted_index = broadcast_if_small(
        inverted_index, 128 * size("postings") + length("term")
    )

    # An extra posting with a null template scores each passage against itself, giving its squared
    # norm. Repartitioning the passages by id avoids shuffling their exploded terms.
    passage_weight = col("tf") * coalesce("idf", lit(1.0))
    self_posting = array(
        struct(lit(None).cast("long").alias("template"), passage_weight.alias("weight"))
    )
    postings = coalesce(concat("postings", self_posting), self_posting)
    squared_norm = F.max(when(isnull("template"), col("product"))).over(
        Window.partitionBy("id")
    )
    candidates = workspace.store(
        _compute_term_frequencies(
            passages.repartition(get_shuffle_partitions(passages), "id"), "id"
        )
        .join(inverted_index, "term", "left")
        .select("id", passage_weight.alias("own"), inline(postings))
        .groupBy("id", "template")
        .agg(F.sum(col("own") * col("weight")).alias("product"))
        .select(
            "id",
            "template",
            F.round(col("product") / sqrt(squared_norm), 9).alias("cosine"),
        )
        .filter(col("cosine") >= min_cosine)
        .join(_get_required_titles(templates), "template")
        .groupBy("id")
        .agg(collect_list(struct("cosine", "license", "title")).alias("matches"))
    )

    def select_best_match(text: Column) -> Column:
        return array_max(
            F.filter("matches", lambda match: text.contains(match["title"]))
        )

    best_match = array_compact(
        array(let(_normalize_phrase(col("text")), select_best_match))
    )
    return (
        passages.join(candidates, "id").select("id", inline(best_match)).drop("title")
    )


def _normalize_phrase(text: Column) -> Column:
    """Join the text's tokens with single spaces and pad both ends with a space."""
    return concat(lit(" "), array_join(_tokenize(text), " "), lit(" "))


def _get_required_titles(templates: DataFrame) -> DataFrame:
    """Return each template's ``license`` and the ``title`` a match must contain (empty if none)."""
    texts = load_full_texts()
    rows = [(texts[name], title) for name, title in TITLES.items()]
    titles = create_literal_table(
        templates.sparkSession, rows, "text: string, title: string"
    )
    title = coalesce(_normalize_phrase(col("title")), lit("")).alias("title")
    return templates.join(titles, "text", "left").select("template", "license", title)


def _resolve_folder_licenses(
    workspace: Workspace, scanned_files: DataFrame, file_licenses: DataFrame
) -> DataFrame:
    """Resolve each folder's ``inherited`` licence from the nearest licence file at or above it."""
    declared = file_licenses.filter("governs").groupBy(col("folder").alias("ancestor"))
    declared = workspace.store(declared.agg(F.max("own").alias("own")))
    folder = col("folder")
    ancestors = transform(folder, lambda _, i: F.slice(folder, 1, i + 1))
    return (
        scanned_files.select("folder")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
        .join(declared, "ancestor")
        .groupBy("folder")
        .agg(max_by("own", size("ancestor")).alias("inherited"))
    )
