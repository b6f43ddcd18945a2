import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from meterwatch.llm.arrays import distinct, look_up, argsort_rows
from meterwatch.llm.components import connected_components, local_connected_components
from meterwatch.llm.parcels import pack_columns, unpack_columns
from meterwatch.llm.text import TokenisedTexts, iter_chunks
from meterwatch.session import create_local_dataframe

NUMBERS = st.one_of(st.integers(0, 3), st.integers(0, 2**40))
RECORDS = st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), max_size=40)


def to_column_arrays(records):
    return list(np.array(records, np.uint64).reshape(-1, 3).T.copy())


@given(RECORDS)
def test_records_are_stably_sorted_and_deduplicated(records):
    assert argsort_rows(to_column_arrays(records)).tolist() == sorted(
        range(len(records)), key=records.__getitem__
    )
    unique, inverse = distinct(to_column_arrays(records))
    assert list(zip(*unique)) == sorted(set(records))
    assert list(zip(*(column[inverse] for column in unique))) == records


@given(RECORDS, RECORDS)
def test_lookup_returns_matching_value_or_zero(keys, other_keys):
    table = {key: i + 1 for i, key in enumerate(sorted(set(keys)))}
    (actual,) = look_up(
        to_column_arrays(list(table)),
        [np.array(list(table.values()))],
        to_column_arrays(other_keys + keys),
    )
    assert actual.tolist() == [table.get(key, 0) for key in other_keys + keys]


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.floats()),
    st.lists(st.booleans()),
    st.binary(),
)
def test_packed_columns_round_trip(integers, floats, flags, data):
    matrix = np.frombuffer(data * 3, np.uint8).reshape(-1, 3)
    int_array = np.array(integers, np.int64)
    columns = [
        int_array,
        np.sort(int_array.view(np.uint64)),
        np.array(floats),
        np.array(flags, bool),
        matrix,
    ]
    for expected, actual in zip(
        columns, unpack_columns(pack_columns(columns)), strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0ab\x00é")))
def test_tokenisation_splits_on_ascii_whitespace_only(texts):
    tokens = TokenisedTexts.between_spaces(
        pa.array(["before", *texts], pa.string())[1:]
    )
    expected = [text.encode().split() for text in texts]
    assert tokens.lengths.tolist() == list(map(len, expected))
    assert tokens.distinct.take(tokens.codes).to_pylist() == [
        word.decode() for text in expected for word in text
    ]


@given(st.lists(st.lists(st.text(max_size=60))))
def test_chunking_preserves_texts_and_order(batches):
    chunks = iter_chunks(
        (pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches),
        50,
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == sum(
        batches, []
    )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (45, 45),
        (99, 50),
    ]
    expected = {node: 0 for node in range(1, 40)} | {
        node: 50 for node in range(51, 100)
    }
    assert (
        dict(
            connected_components(
                create_local_dataframe(spark, edges, "node long, root long")
            ).rows.collect()
        )
        == expected
    )
    assert local_connected_components(100, *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(100)
    ]
