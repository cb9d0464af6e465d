"""Tests that every corpus query matches a brute-force reference on typical, edge-case and empty data."""

import pytest

from tests.background import start_cases
from tests.llm.laws import PROPERTY_CHECKS


@pytest.fixture(scope="module")
def results(request, spark, corpora):
    yield from start_cases(
        request, lambda query, data: query(spark, corpora[data]).toArrow().to_pylist()
    )


@pytest.mark.parametrize("data", ["typical", "odd", "empty"])
@pytest.mark.parametrize("query", PROPERTY_CHECKS)
def test_query_matches_reference(query, data, results, corpora, request):
    PROPERTY_CHECKS[query](results[request.node.name].result(), corpora[data])
