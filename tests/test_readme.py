from pathlib import Path

from sessionflow.plans import available_plans


def test_readme_lists_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in available_plans() if f"| `{name}` |" not in readme] == []
