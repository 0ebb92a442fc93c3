import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from plaudit.functions import text
from plaudit.models.batches import split_words
from plaudit.operators.cleaning import with_tokens
from plaudit.sources.reports import create_small_df
from tests import brute_force
from tests.made_up import EDGE_CASE_TEXTS

EDGE_CASE_CHARS = "'''dtresvlm DTS_1\n\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{RIGHT SINGLE QUOTATION MARK}"
text_lists_strategy = st.lists(
    st.text(EDGE_CASE_CHARS) | st.text(), min_size=1, max_size=50
)


def create_texts_df(spark, texts):
    return create_small_df(spark, [(value,) for value in texts], "text string")


def evaluate_expression(spark, expression, texts):
    return [
        row[0] for row in create_texts_df(spark, texts).select(expression).collect()
    ]


def test_normalize_text(spark):
    expected = {
        "I can't go, won't pay $20!": "i can not go won not pay ",
        "Joe's  caf\N{LATIN SMALL LETTER E WITH ACUTE} isn't bad": "joe is caf isn not bad",
        "They\N{RIGHT SINGLE QUOTATION MARK}re 'the best'": "they re nothe best ",
        "I'd say we've won": "i would say we have won",
        "You'll see, I'm sure they're OK": "you will see i am sure they are ok",
        "O'Reilly": "o areilly",
        "123 !!!": " ",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, text.normalize_text("text"), expected) == list(
        expected.values()
    )


def test_expand_contractions_accepts_custom_rules(spark):
    expanded = text.expand_contractions("text", {"em": "them"})
    assert evaluate_expression(spark, expanded, ["get 'em, it's 'free'"]) == [
        "get  them, it's 'free'"
    ]


def test_collapse_spaces_does_not_trim(spark):
    assert evaluate_expression(
        spark, text.collapse_spaces("text"), ["  a   b\t\tc "]
    ) == [" a b\t\tc "]


@settings(max_examples=15, deadline=None, database=None)
@given(texts=text_lists_strategy)
def test_cleaning_matches_plain_python_and_is_idempotent(spark, texts):
    normalized = text.normalize_text("text")
    is_unchanged = text.normalize_text(normalized) == normalized
    results = F.struct(
        text.extract_clean_words("text"), text.tokenize(normalized), is_unchanged
    )
    for value, (words, tokens, is_idempotent) in zip(
        texts, evaluate_expression(spark, results, texts)
    ):
        assert words == tokens == brute_force.clean_words(value)
        assert is_idempotent


@settings(database=None, deadline=None)
@given(
    texts=text_lists_strategy,
    data_type=st.sampled_from([pa.string(), pa.large_string()]),
)
def test_batch_word_splitting_matches_plain_python(texts, data_type):
    sliced = pa.array(["skipped", *texts, None], data_type).slice(1)
    *actual, null_result = split_words(sliced).to_pylist()
    assert [list(filter(None, words)) for words in actual] == [
        re.findall("[a-z]+", value.lower()) for value in texts
    ]
    assert null_result is None


def test_batch_word_splitting_handles_all_unicode_characters():
    characters = "x".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    (words,) = split_words(pa.array([characters])).to_pylist()
    assert list(filter(None, words)) == re.findall("[a-z]+", characters.lower())


def test_tokens_match_mllib_stages(spark):
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    df = with_tokens(
        create_texts_df(
            spark, [value for value in EDGE_CASE_TEXTS if value is not None]
        ),
        stop_words,
    )
    df = df.withColumns(
        {"normalized": text.normalize_text("text"), "terms": text.add_bigrams("tokens")}
    )
    df = RegexTokenizer(
        inputCol="normalized", outputCol="split", pattern=r"\W"
    ).transform(df)
    df = StopWordsRemover(inputCol="split", outputCol="expected").transform(df)
    for row in NGram(inputCol="expected", outputCol="pairs").transform(df).collect():
        assert row.tokens == row.expected
        assert row.terms == row.expected + row.pairs


def test_with_tokens_supports_keep_list_and_empty_stop_words(spark):
    df = create_texts_df(spark, ["It isn't good, not good", None])
    tokenized_df = with_tokens(df, ["IT", "not", "o'clock", "a\\"], keep=["not"])
    assert [row.tokens for row in tokenized_df.collect()] == [
        ["isn", "not", "good", "not", "good"],
        None,
    ]
    assert with_tokens(df, []).first().tokens[0] == "it"


def test_truncate_text_counts_characters_not_bytes(spark):
    emoji = "\N{GRINNING FACE}"
    truncated = evaluate_expression(
        spark, text.truncate_text(F.col("text"), 5), [emoji * 5, emoji * 6, None]
    )
    assert truncated == [emoji * 5, emoji * 2 + "...", None]
