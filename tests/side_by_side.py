"""Run the cases of a parametrized test concurrently.

Query planning dominates the runtime of a Spark job on a few rows, so long lists of jobs finish
several times faster when run concurrently. Each case is still reported as a separate test.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_futures: dict[str, Future] = {}


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> None:
    """Run ``check`` once for each selected case and re-raise any failure of the current case."""
    if request.node.nodeid not in _futures:
        with ThreadPoolExecutor(max_workers=6) as pool:
            for case in request.session.items:
                if case.function is request.function:
                    _futures[case.nodeid] = pool.submit(check, **case.callspec.params)
    _futures[request.node.nodeid].result()
