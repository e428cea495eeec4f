"""The README's function tables name functions that exist."""

from __future__ import annotations

import importlib
import os
import re

from keelson.plans import vessel_log


def test_listed_functions_exist():
    with open(os.path.join(os.path.dirname(__file__), "..", "README.md"), encoding="utf-8") as f:
        sections = re.findall(r"^### [^\n]*\(`(keelson\.operators\.\w+)`\)\n(.*?)(?=^##)", f.read(), re.M | re.S)
    assert sections
    for name, text in sections:
        places = importlib.import_module(name), vessel_log  # queries that store tables are among the plans
        listed = re.findall(r"^\| `(\w+)` \|", text, re.M)
        assert listed
        assert [x for x in listed if not any(hasattr(p, x) for p in places)] == []
