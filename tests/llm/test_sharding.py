import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, numbered, table
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm.corpus import read_table
from tierhouse.llm.queries import document_shards
from tierhouse.llm.sharding import assign_shards, karmarkar_karp_partition, write_shards


def compute_partition_loads(sizes, partition_ids):
    loads = Counter()
    for size, partition_id in zip(sizes, partition_ids, strict=True):
        loads[partition_id] += size
    return sorted(loads.values())


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_karmarkar_karp_matches_textbook_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert compute_partition_loads(sizes, karmarkar_karp_partition(sizes, 2)) == [
        14,
        16,
    ]
    assert compute_partition_loads(sizes, karmarkar_karp_partition(sizes, 3)) == [
        8,
        11,
        11,
    ]


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=60), st.integers(1, 9))
def test_load_imbalance_never_exceeds_largest_item_size(sizes, num_partitions):
    loads = compute_partition_loads(
        sizes, karmarkar_karp_partition(sizes, num_partitions)
    )
    assert len(loads) == min(num_partitions, len(sizes))
    assert loads[-1] - loads[0] <= max(sizes)


def test_multilevel_sharding_balances_skewed_data_regardless_of_partitioning(
    spark, many_tasks
):
    rng = random.Random(1)
    texts = [f"{i} " + "x" * rng.randrange(400) for i in range(4000)] + [
        "copy " * 9
    ] * 2000
    documents_df = numbered(spark, texts)
    rows = assign_shards(documents_df, 6, block_groups=48).collect()
    loads = compute_partition_loads(
        [row.size for row in rows], [row.shard for row in rows]
    )
    assert len(loads) == 6 and loads[-1] - loads[0] <= 50
    assert len({row.shard for row in rows if row.doc_id >= 4000}) == 1
    assert_contiguous_slots(rows)
    assert collect_sorted_rows(
        assign_shards(documents_df.repartition(7), 6, block_groups=48)
    ) == collect_sorted_rows(rows)


def test_edge_case_and_duplicate_rows_each_get_a_slot(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "one"),
        (None, None),
        (50, "é" * 2_000_000),
    ]
    rows = assign_shards(table(spark, input_rows), 40).collect()
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in input_rows
    ]
    assert collect_sorted_rows(
        (row.doc_id, row.size) for row in rows
    ) == collect_sorted_rows(expected_sizes)
    assert len({row.shard for row in rows}) == len(
        {text or "" for _, text in input_rows}
    )
    assert_contiguous_slots(rows)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(table(spark, []), 3).collect() == []


def test_written_shards_contain_all_documents(spark, tmp_path):
    documents_df = numbered(spark, EDGE_CASE_TEXTS)
    write_shards(documents_df, 3, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("row.*")
    ) == collect_sorted_rows(documents_df)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3


def test_corpus_shards_are_balanced_within_100_bytes(spark):
    folder = get_test_data_path("sf0.1")
    texts_by_id = {
        row.doc_id: (row.text or "").encode()
        for row in read_table(spark, folder, "documents").collect()
    }
    rows = document_shards(spark, folder).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text) for doc_id, text in texts_by_id.items()
    }
    assert len({(texts_by_id[row.doc_id], row.shard) for row in rows}) == len(
        set(texts_by_id.values())
    )
    loads = compute_partition_loads(
        [row.size for row in rows], [row.shard for row in rows]
    )
    assert len(loads) == 40 and loads[-1] - loads[0] < 100
    assert_contiguous_slots(rows)
