import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm import bpe, jobs
from gleanery.llm.transducer import Transducer, required_lookahead
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_random_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, records, read_table_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def coders(request):
    path = get_tokenizer_path(request.param)
    return Tokenizer.from_file(path), bpe.Encoder(path), bpe.Decoder(path)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("a's \n\t.́  　\u0085  é1Σ"), min_size=1))
def test_encode_and_decode_match_reference_tokenizer(coders, texts):
    reference, encoder, decoder = coders
    ids = encoder(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decoder.decode_lists(ids).to_pylist() == [
        reference.decode(row, False) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize(
    "word",
    ["a" * 5001, "ha" * 3000, "-" * 4000, make_random_text(1, 2000).replace(" ", "")],
    ids=len,
)
def test_encodes_words_longer_than_window(coders, word):
    reference, encoder, _ = coders
    assert (
        encoder(pa.array([word]))[0].as_py()
        == reference.encode(word, add_special_tokens=False).ids
    )


def test_encodes_bmp_characters_adjacent_to_letters_and_whitespace(coders):
    reference, encoder, _ = coders
    texts = [
        f"{c}{c} A{c}. {c}"
        for c in map(
            chr, [*range(0x3500), *range(0x9F00, 0xAD00), *range(0xF800, 0x10000)]
        )
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_transducer_emits_tokens_before_end_of_word(coders):
    reference = coders[0]
    transducer = coders[1].transducer
    # The offsets declare an effectively unbounded word, but only its first window is allocated.
    window = np.resize(
        [reference.token_to_id(letter) for letter in "thequickbrownfox"],
        transducer.capacity,
    )
    _, tokens = next(transducer.steps(window, np.array([0, 10**15])))
    emitted_length = sum(len(reference.id_to_token(token)) for token in tokens)
    assert (
        transducer.lookahead
        <= emitted_length
        <= transducer.capacity - transducer.lookahead
    )


def test_required_lookahead_for_merge_chains():
    assert required_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert required_lookahead([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    with pytest.raises(ValueError, match="ranks before"):
        required_lookahead([("ab", "a"), ("a", "b")])


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(5)
    for _ in range(300):
        tokens, merges = list("abc"), []
        for _ in range(rng.randint(1, 12)):
            if "".join(pair := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        transducer = Transducer({token: i for i, token in enumerate(tokens)}, merges)
        symbols = np.array(rng.choices(range(3), k=120), np.int32)
        expected = "".join(f"[{tokens[symbol]}]" for symbol in symbols)
        for left, right in merges:
            expected = expected.replace(f"[{left}][{right}]", f"[{left}{right}]")
        assert (
            "".join(
                f"[{tokens[token]}]"
                for token in transducer(symbols, np.array([0, 120]))[0]
            )
            == expected
        )


def test_incremental_decoding_matches_batch_decoding(coders):
    reference, _, decoder = coders
    # The random byte tokens deliberately produce invalid UTF-8.
    ids = reference.encode(
        EDGE_CASE_TEXTS[4], add_special_tokens=False
    ).ids + random.Random(1).choices(range(256), k=500)
    assert "".join(
        decoder.feed(np.array([i])) for i in ids
    ) + decoder.finish() == reference.decode(ids, False)


def test_edge_case_rows_round_trip_losslessly(spark):
    path = get_tokenizer_path(TOKENIZER_FILES[1])
    texts = [
        *EDGE_CASE_TEXTS,
        (make_random_text(2, 500) + " ") * 500,
        (None, "no id"),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    rows = records(bpe.decode_ids(bpe.encode_texts(docs_df, path), path))
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    assert all(row["decoded"] == (row["text"] or "") for row in rows)
    assert bpe.encode_texts(documents(spark, []), path).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = frame(
        spark, [(None,), ([],), ([None, -4, 64, 10**6, 320],)], "ids array<int>"
    )
    assert_rows(
        bpe.decode_ids(ids_df, get_tokenizer_path()).select("decoded"),
        [("",), ("",), ("a a</w>",)],
    )


def test_token_digests_on_sample_data(spark, small_dir):
    reference = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids, False))
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(jobs.token_digests(spark, small_dir), expected)
