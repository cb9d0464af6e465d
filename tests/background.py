"""Run parametrised test cases concurrently. Small Spark jobs spend most of their time waiting, so this saves minutes."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Use with ``yield from`` in a fixture. Yields the futures keyed by test name.
    """
    pool = ThreadPoolExecutor(6)
    module_tests = [item for item in request.session.items if item.path == request.path]
    cases = [item for item in module_tests if request.fixturename in item.fixturenames]
    yield {case.name: pool.submit(run_case, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)
