"""Every query with a SQL definition returns what that says, on ordinary, odd and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support.results import assert_same_records, records, run_sql
from tillworks import queries
from tillworks.definitions import list_defined_queries, load_definition

# The fixtures that give each kind of input its session and its folder.
INPUTS = {
    "ordinary": ("spark", "small_dir"),
    "odd": ("strained", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def outcomes(request) -> Iterator[dict[tuple[str, str], Future]]:
    """The selected cases, run side by side: a query on tiny tables leaves most cores idle."""

    def run(name, session, data_dir):
        actual = records(getattr(queries, name)(session, data_dir))
        return actual, run_sql(data_dir, load_definition(name))

    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == test_query_equals_its_definition.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            run, name, *map(request.getfixturevalue, INPUTS[tables])
        )
        for name, tables in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", INPUTS)
@pytest.mark.parametrize("name", list_defined_queries())
def test_query_equals_its_definition(outcomes, name, tables):
    actual, expected = outcomes[name, tables].result()
    assert_same_records(actual, expected)
    assert (
        expected or tables != "odd"
    ), "the odd tables should give every query something to do"


def test_every_definition_belongs_to_a_query():
    assert set(list_defined_queries()) <= set(queries.__all__)
