"""Every operator on documents handles odd rows, empty tables and clashing column names."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import frame, odd_texts
from tidings.llm.decontamination import remove_passages
from tidings.llm.licenses import find_licenses
from tidings.llm.lines import drop_shared_lines
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.packing import pack_sequences
from tidings.llm.pseudonyms import pseudonymise
from tidings.llm.quality import judge_quality
from tidings.llm.text_cnn import TextCNN
from tidings.llm.toxicity import ToxicityModel, score_toxicity


def _decontaminate(docs):
    items = [(1, "word1 word2"), (2, None), (None, "long long"), (3, "")]
    return remove_passages(docs, docs.sparkSession.createDataFrame(items, "item_id long, text string"))


OPERATORS = {
    "lines": drop_shared_lines,
    "decontamination": _decontaminate,
    "licenses": find_licenses,
    "quality": judge_quality,
    "toxicity": lambda docs: score_toxicity(docs, ToxicityModel(TextCNN())),
    "packing": pack_sequences,
    "pseudonyms": lambda docs: pseudonymise(docs, b"key"),
    "near duplicates": near_duplicates,
}
KEEPS_COLUMNS = set(OPERATORS) - {"packing", "near duplicates"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_stay_whole(spark, name):
    docs = frame(spark, odd_texts())
    result = OPERATORS[name](docs)
    rows = result.collect()
    assert sorted((r.doc_id for r in rows if not r.asDict().get("piece")), key=str) == sorted((i for i, _ in odd_texts()), key=str)
    if name in KEEPS_COLUMNS:
        assert result.columns[: len(docs.columns)] == docs.columns
        assert {r.of for r in rows} == {"of"}
        assert next(r for r in rows if r.doc_id == 1).text is None


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](frame(spark, []).filter(F.lit(True))).collect() == []
