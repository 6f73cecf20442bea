"""Jobs that apply each operator to a full table with production settings.

The ``*_SQL`` constants are DuckDB reference queries that the tests compare results against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from perkmart.llm import (
    fill_in_middle,
    language,
    packing,
    pii,
    pii_patterns,
    tokenization,
    top_k,
)
from perkmart.llm.collocations import find_collocations
from perkmart.llm.corpus import read_table, select_unique_documents
from perkmart.llm.decontamination import find_leaks
from perkmart.llm.jaccard_join import find_similarity_components
from perkmart.llm.lines import drop_repeated_lines
from perkmart.llm.near_duplicates import find_near_duplicates
from perkmart.llm.passages import find_repeated_passages, remove_passages
from perkmart.llm.sharding import assign_shards
from perkmart.sources.scratch import resolve_output_dir


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantized inner product."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    texts = _read_texts(spark, data_dir)
    cleaned = remove_passages(texts, find_repeated_passages(texts))
    passages = coalesce("passages", array())
    return cleaned.select(
        "doc_id",
        (size(passages) > 0).alias("has_repeats"),
        size(passages).cast("long").alias("n_passages"),
        array_sort(array_distinct(passages["source_id"])).alias("source_doc_ids"),
        to_json(passages).alias("passages"),
        "text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum coverage."""
    texts = _read_texts(spark, data_dir)
    leaks = find_leaks(texts, read_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    return (
        select_unique_documents(texts)
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
        )
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def personal_data(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return per-document counts and a hash of PII pattern matches, plus all spans as a string.

    The tagger uses a SentencePiece model's vocabulary to identify common words.
    """
    texts = _read_texts(spark, data_dir)
    tagger = pii.fit_default_tagger(
        texts, tokenization.read_model(spark, model_path).frequent_words()
    )
    tagged = pii.find_personal_data(texts, tagger, keep_text=False)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return tagged.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_patterns.KINDS
        ),
        sha2(_format_spans(filter_spans(*pii_patterns.KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``."""
    transducer = tokenization.load_transducer(docs.sparkSession, model_path)
    encoded = tokenization.encode(
        docs.select("doc_id", "text"), transducer, keep_text=False
    )
    token_count = coalesce(array_size("token_ids"), lit(0)).cast("long")
    return encoded.select(
        "doc_id", token_count.alias("n_tokens"), "token_ids", "round_trip"
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to its text."""
    return tokenize(_read_texts(spark, data_dir), model_path)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write all documents as packed 2,048-token sequences and return the written rows."""
    transducer = tokenization.load_transducer(spark, model_path)
    sequences = packing.pack_sequences(_read_texts(spark, data_dir), transducer)
    output_path = resolve_output_dir(spark, output_dir, "packed")
    return packing.write_sequences(sequences, f"{output_path}/sequences")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_language_model(docs.filter(~is_held_out))
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return language.predict_languages(texts, model, keep_text=False)


_TRANSITIVE_CLOSURE_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT src, dst
    FROM (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= {percent} * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""{_TRANSITIVE_CLOSURE_SQL.format(percent=75)}
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size and metadata distribution.

    Size-based assignment is not stable when growing to 41 shards, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    cleaned = drop_repeated_lines(_read_texts(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), sized AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS size
    FROM pieces
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(range(1, len(words) - size + 2),
            lambda i: words[i:i + size - 1])) AS words
        FROM sized
    ) GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10
), scored AS (
    SELECT c.*, head.f AS l, tail.f AS r, (1000000::HUGEINT * a * a // l // r)::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), nested AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f
    FROM counts WHERE len(words) = 3 AND f >= 10
), standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored s
    WHERE NOT EXISTS (
        FROM nested WHERE lang = s.lang AND words = s.words AND 100 * f >= 50 * s.a
    )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 top-scoring bigrams and trigrams with 10 or more occurrences."""
    return find_collocations(read_table(spark, data_dir, "documents"))


INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens, len(tokens) AS n,
           list_transform(range(4),
               lambda i: ('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT) AS h
    FROM documents
), cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
           coalesce(array_to_string(tokens[:cuts[1]], ''), '') AS prefix,
           coalesce(array_to_string(tokens[cuts[1] + 1:cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(tokens[cuts[2] + 1:], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN whole
           WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
           ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and hashes of its output and restored text."""
    examples = fill_in_middle.transform(
        _read_texts(spark, data_dir).fillna({"text": ""})
    )
    return examples.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(fill_in_middle.restore_text(), 256).alias("restored_sha256"),
    )


JACCARD_COMPONENTS_SQL = f"""{_TRANSITIVE_CLOSURE_SQL.format(percent=80)}
SELECT doc_id, n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 80%."""
    return find_similarity_components(_read_texts(spark, data_dir))
