"""Pytest plugin that runs a module's tests concurrently in a thread pool when marked `side_by_side`.

On small inputs Spark's runtime is dominated by single-threaded planning, so this speeds up the suite severalfold.
A marked test may use `target`, its own parametrized arguments, and module- or session-scoped fixtures.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6

_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_configure(config):
    config.addinivalue_line(
        "markers",
        "side_by_side: run in a thread, beside the module's other marked tests",
    )


@pytest.fixture(scope="module", autouse=True)
def _start_marked_tests(request, tmp_path_factory):
    def resolve_argument(item, name):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if name == "target":
            return str(tmp_path_factory.mktemp("target"))
        return params[name] if name in params else request.getfixturevalue(name)

    pool = ThreadPoolExecutor(MAX_WORKERS)
    for item in request.session.items:
        if item.module is request.module and item.get_closest_marker("side_by_side"):
            kwargs = {
                name: resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            }
            item.stash[_FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for a marked test's future instead of calling the test, propagating any exception."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
