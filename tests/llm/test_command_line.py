import pyarrow.parquet as pq
import pytest

from boostframe.llm.__main__ import main
from tests.llm.corpus import read_document_texts


@pytest.mark.usefixtures("spark")
def test_job_writes_row_for_every_document(data_dir, tmp_path):
    main(["languages", data_dir, str(tmp_path / "result")])
    assert set(pq.read_table(tmp_path / "result")["doc_id"].to_pylist()) == set(
        read_document_texts(data_dir)
    )


def test_unknown_job_prints_usage(capsys):
    with pytest.raises(SystemExit):
        main(["other", "data", "result"])
    assert "usage:" in capsys.readouterr().err
