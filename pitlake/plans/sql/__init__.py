"""Reference SQL (DuckDB dialect) that states some queries' results directly, for testing."""

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


NAMES = ("process_prices", "build_fundamentals", "resolve_cik", "quarter_completeness")
