"""End-to-end tests of the command-line jobs, from input files to output files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from snowloom.llm.__main__ import main
from tests.support import data_dir


@pytest.mark.parametrize(
    ("job", "folder", "column"),
    [
        ("sample_pieces", "sample_pieces", "lossless"),
        ("fingerprint_documents", "fingerprint_documents", "sketch"),
        ("score_repetitiveness", "score_repetitiveness", "bits_per_byte"),
        ("write_token_matrices", "sequences", "n_tokens"),
    ],
)
def test_job_writes_output(spark, tmp_path, job, folder, column):
    main([job, data_dir("sf0.001"), str(tmp_path)])
    values = pq.read_table(tmp_path / folder)[column].to_pylist()
    assert sum(map(bool, values)) > 0.95 * len(values) > 0
