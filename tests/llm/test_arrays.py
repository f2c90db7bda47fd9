import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import arrays, records
from orderloom.llm.sets import parity_bitmaps

TEXTS = st.lists(st.text(" \t\n\r\x0b\x00\x1c\u00a0abABé.", max_size=12), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_spans_match_whitespace_split_and_hash_consistently(texts):
    content, offsets = arrays.flatten_bytes(pa.array(["skipped", *texts])[1:])
    starts, ends, word_offsets = arrays.find_word_spans(content, offsets)
    lowered = arrays.lower_ascii(content)
    words = [lowered[start:end].tobytes() for start, end in zip(starts, ends)]
    expected = [text.encode().lower().split() for text in texts]
    assert [words[a:b] for a, b in zip(word_offsets, word_offsets[1:])] == expected
    hashes = arrays.SpanHasher(lowered)(starts, ends).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_normalization_preserves_original_offsets():
    normalized = arrays.normalize_texts(["", "  Ça — VA?!", "İ\U0001f600x"])
    texts = [
        "".join(map(chr, part))
        for part in np.split(normalized.chars, normalized.offsets[1:-1])
    ]
    assert texts == ["", "ça va ", "i x"]
    assert normalized.original_span(1, 3, 5) == (7, 9)


def test_slice_by_size_isolates_oversized_item():
    slices = arrays.slice_by_size(np.array([2, 2, 9, 0, 1]), 4)
    assert [(part.start, part.stop) for part in slices] == [(0, 2), (2, 3), (3, 5)]


@given(st.sets(st.integers(0, 500)), st.sets(st.integers(0, 500)))
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(left, right):
    hashes = arrays.mix64(np.array([*left, *right], np.uint64))
    bitmaps = parity_bitmaps(
        hashes, arrays.counts_to_offsets([len(left), len(right)]), 128
    )
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(left ^ right)


def test_packed_records_round_trip_by_hash_bucket():
    dtype = np.dtype([("hash", "u8"), ("payload", "i4")])
    input_records = np.array([(i * 7, -i) for i in range(100)], dtype)
    packed = pa.table(records.pack_records(input_records, input_records["hash"], 9))
    for i, bucket in enumerate(packed["bucket"].to_pylist()):
        expected = input_records[input_records["hash"] % 9 == bucket]
        assert (
            records.unpack_records(packed[i : i + 1], dtype).tolist()
            == expected.tolist()
        )
    assert len(packed) == 9
