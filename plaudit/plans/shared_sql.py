"""Shared DuckDB expressions and CTEs used to build the reference SQL for each query."""

RAW_WORDS = (
    "regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z]+')"
)

EXPANDED_TEXT = """
    replace(replace(replace(replace(replace(replace(replace(
        lower(replace(text, chr(304), 'i' || chr(775))),
        '''d', ' would'), '''t', ' not'), '''re', ' are'), '''s', ' is'),
        '''ll', ' will'), '''ve', ' have'), '''m', ' am')
"""

CLEAN_WORDS = f"regexp_extract_all({EXPANDED_TEXT}, '[a-z]+')"

# Check NaN explicitly: Parquet statistics exclude NaN, and DuckDB would rely on them for a plain range predicate.
IS_VALID_RATING = "(NOT isnan(stars) AND stars BETWEEN 1 AND 5)"

TRUE_CLASS = f"if({IS_VALID_RATING}, if(stars <= 2, 'negative', if(stars <= 3.5, 'neutral', 'positive')), NULL)"

SENTIMENT_COUNTS = """
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'positive') AS positive
"""

POSTED_DAY = "CAST(timezone('UTC', posted_at) AS DATE)"

# Aggregate expression; requires ``true_class`` and ``sentiment`` columns.
WEIGHTED_F1 = "({}) / count(*)".format(" + ".join(f"""
        count(*) FILTER (true_class = '{name}')
        * 2 * count(*) FILTER (true_class = '{name}' AND sentiment = '{name}')
        / greatest(count(*) FILTER (true_class = '{name}') + count(*) FILTER (sentiment = '{name}'), 1)
        """ for name in ("negative", "neutral", "positive")))

CLASSES_CTE = (
    "classes(number, name) AS (VALUES (0, 'negative'), (1, 'neutral'), (2, 'positive'))"
)

COMPLETE_CTE = """
complete AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM reviews WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(stars)
)"""

USABLE_CTE = f"""{COMPLETE_CTE},
usable AS (SELECT *, CAST(stars > 3 AS INTEGER) AS label FROM complete WHERE stars BETWEEN 1 AND 5)"""


def build_tokens_cte(source: str) -> str:
    """Build the ``tokenized`` CTE (``source`` plus ``words`` and ``tokens``) and ``uses`` (one ``term`` row per token)."""
    return f"""
tokenized AS (
    SELECT * EXCLUDE (stops), list_filter(words, lambda w: NOT list_contains(stops, w)) AS tokens
    FROM (
        SELECT *, {CLEAN_WORDS} AS words, (SELECT coalesce(list(word), []) FROM stop_words) AS stops
        FROM {source}
    )
),
uses AS (SELECT * EXCLUDE (text, words, tokens), unnest(tokens) AS term FROM tokenized)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(CAST({value} AS HUGEINT) * {factor} % {2**32})"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} + ({value} >> {32 - bits}))"


def _murmur3_mix_block(block: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


def _read_block(start: str) -> str:
    return (
        "("
        + " + ".join(
            f"ascii(substr(term, {start} + {n}, 1)) * {256**n}::BIGINT"
            for n in range(4)
        )
        + ")"
    )


# The ``hashed`` CTE adds each ASCII term's hash bucket to ``uses``, using standard 32-bit MurmurHash3 with seed 42.
HASHED_CTE = f"""
mixed AS MATERIALIZED (
    SELECT term, xor(xor(
        list_reduce(
            [{_murmur3_mix_block(_read_block("at_"))} FOR at_ IN range(1, length(term) - 2, 4)],
            lambda h, k: ({_rotate_left("xor(h, k)", 13)} * 5 + {0xE6546B64}) % {2**32},
            42::HUGEINT
        ),
        {_murmur3_mix_block(_read_block("length(term) // 4 * 4 + 1"))}), length(term)) AS h
    FROM (SELECT DISTINCT term FROM uses)
),
avalanched AS (
    SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h1, {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2,
           xor(h2, h2 >> 16) AS h3, if(h3 < {2**31}, h3, h3 - {2**32}) AS signed_hash
    FROM mixed
),
hashed AS (
    SELECT uses.*, CAST((signed_hash % 10000 + 10000) % 10000 AS INTEGER) AS bucket
    FROM uses JOIN avalanched USING (term)
)"""


def build_embeddings_cte(source: str) -> str:
    """Build the ``embedded`` CTE, which adds ``n_known`` and ``embedding`` columns to ``source``."""
    return f"""
components AS (
    SELECT term, generate_subscripts(vector, 1) AS dimension, unnest(vector) AS value FROM word_vectors
),
distinct_texts AS MATERIALIZED (SELECT text, row_number() OVER () AS text_id FROM {source} GROUP BY text),
means AS (
    SELECT text_id, max(n_known) AS n_known, list(value ORDER BY dimension) AS mean
    FROM (
        SELECT text_id, dimension, count(*) AS n_known, avg(value) AS value
        FROM (SELECT text_id, unnest({RAW_WORDS}) AS term FROM distinct_texts) JOIN components USING (term)
        GROUP BY ALL
    ) GROUP BY ALL
),
embedded AS (
    SELECT {source}.*,
           CASE WHEN text IS NOT NULL THEN CAST(coalesce(n_known, 0) AS INTEGER) END AS n_known,
           CASE WHEN text IS NOT NULL THEN coalesce(
               mean, (SELECT [0::DOUBLE FOR x IN any_value(vector)] FROM word_vectors)
           ) END AS embedding
    FROM {source} LEFT JOIN distinct_texts USING (text) LEFT JOIN means USING (text_id)
)"""


# Columns derived from ``log_odds``.
CLASSIFICATION_COLUMNS = """
    1 / (1 + exp(-log_odds)) AS probability,
    1 / (1 + exp(-abs(log_odds))) AS confidence,
    CASE WHEN probability >= 0.7 THEN 'positive'
         WHEN 1 - probability >= 0.7 THEN 'negative'
         WHEN probability IS NOT NULL THEN 'neutral' END AS sentiment
"""


def build_scores_cte(source: str) -> str:
    """Build the ``all_scored`` CTE (``source`` plus frozen model predictions) and ``scored`` (non-null text only)."""
    return f"""{build_embeddings_cte(source)},
all_scored AS (
    SELECT * EXCLUDE (embedding), {CLASSIFICATION_COLUMNS}
    FROM (
        SELECT *, (
            SELECT sum((list_dot_product(weights, embedding) + bias) * if(class_name = 'positive', 1, -1))
            FROM sentiment_head
        ) AS log_odds
        FROM embedded
    )
),
scored AS (SELECT * FROM all_scored WHERE text IS NOT NULL)"""


EMBEDDED_CTE = build_embeddings_cte("reviews")
SCORED_CTE = build_scores_cte("reviews")
RATED_CTE = f"{SCORED_CTE}, rated AS (SELECT *, {TRUE_CLASS} AS true_class FROM scored WHERE true_class IS NOT NULL)"

ANNOTATED_CTE = f"""
annotated AS (
    SELECT review_id, business_id, results, {TRUE_CLASS} AS true_class,
           CASE WHEN list_contains(results, 'negative') THEN 'negative'
                WHEN list_contains(results, 'neutral') THEN 'neutral'
                WHEN list_contains(results, 'positive') THEN 'positive' END AS sentiment
    FROM (SELECT * EXCLUDE (sentiment), [a.result FOR a IN sentiment] AS results FROM review_annotations)
)"""

# Top ten businesses per polarity, with names. Requires a ``votes`` CTE with a ``(polarity, business_id)`` row per review.
TOP_TEN_CTE = """
top_ten AS (
    SELECT polarity, rank_no, business_id, name AS business_name, n_reviews
    FROM (
        SELECT polarity, business_id, count(*) AS n_reviews, CAST(row_number() OVER (
            PARTITION BY polarity ORDER BY count(*) DESC, business_id NULLS FIRST
        ) AS INTEGER) AS rank_no
        FROM votes WHERE polarity IN ('positive', 'negative') GROUP BY polarity, business_id
    ) JOIN businesses USING (business_id)
    WHERE rank_no <= 10
)"""

SCORED_TOP_TEN_CTE = f"{SCORED_CTE}, votes AS (SELECT sentiment AS polarity, business_id FROM scored), {TOP_TEN_CTE}"

# ``ok`` holds the line if it passes validation, and is null otherwise.
VALIDATED_REVIEW_LINES_CTE = """
lines AS (
    SELECT line_id, raw_line, if(json_valid(raw_line), raw_line, NULL) AS line
    FROM review_lines WHERE trim(raw_line, ' ' || chr(9)) != ''
),
checked AS (
    SELECT line_id, raw_line, CASE WHEN json_type(line, '$.review_id') = 'VARCHAR'
        AND list_has_all(['NULL', 'VARCHAR'], json_type(line, ['$.user_id', '$.business_id', '$.text', '$.posted_at']))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(line, ['$.stars']))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(line, ['$.useful', '$.funny', '$.cool']))
        THEN line END AS ok
    FROM lines
)"""
