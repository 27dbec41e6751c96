"""Check that operators return the same results when every input task fails midway and is retried."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import TaskContext

from dialhouse.llm.capture_index import build_url_ranges
from dialhouse.llm.jaccard import group_near_duplicates
from dialhouse.llm.licenses import scan_licenses
from dialhouse.llm.line_dedup import remove_repeated_chunks
from dialhouse.llm.queries import packing_manifest
from dialhouse.llm.warc import REVISIT, read_captures, write_archives
from tests.llm.support import generate_text
from tests.support import to_multiset


def fail_first_task_attempt(df, marker_dir):
    """Return the same rows, but make each task's first attempt write a marker file and fail after half a batch."""
    marker_dir.mkdir()

    def inject_failure(batches):
        context = TaskContext.get()
        for batch in batches:
            if context.attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2 + 1)
                (marker_dir / str(context.taskAttemptId())).touch()
                raise ConnectionError("Lost on purpose")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize(
    "operator",
    [scan_licenses, remove_repeated_chunks, packing_manifest, group_near_duplicates],
)
def test_task_retries_do_not_drop_or_duplicate_rows(make_table, tmp_path, operator):
    texts = [
        f"{generate_text(70, i % 20)}\nAll rights reserved {i % 40}" for i in range(60)
    ]
    docs = make_table(
        "documents", [(n, text, f"source{n % 4}") for n, text in enumerate(texts)]
    )
    with ThreadPoolExecutor() as pool:
        inputs = [docs, fail_first_task_attempt(docs, tmp_path / "lost")]
        baseline, retried = pool.map(
            lambda df: sorted(map(repr, operator(df).collect())), inputs
        )
    assert any(tmp_path.glob("lost/*")) and retried == baseline


def test_archives_contain_each_page_exactly_once_after_task_retries(
    make_table, tmp_path
):
    rows = [
        (page_id, f"http://a.test/{page_id}", generate_text(30, page_id % 20))
        for page_id in range(60)
    ]
    pages = make_table("pages", rows)
    archive_dir = str(tmp_path / "archives")
    write_archives(
        fail_first_task_attempt(pages, tmp_path / "lost"),
        archive_dir,
        max_file_bytes=1000,
    )
    captures = read_captures(build_url_ranges(pages), archive_dir).collect()
    assert any(tmp_path.glob("lost/*"))
    assert to_multiset(
        (row.page_id, row.url, row.payload.decode()) for row in captures
    ) == to_multiset(rows)
    revisits = {
        row.page_id: row.refers_to for row in captures if row.record_type == REVISIT
    }
    assert revisits == {page_id: page_id % 20 for page_id in range(20, 60)}
