"""Helpers for building large expressions as SQL strings.

The ``Column`` API makes one JVM call per node, which would take most of a second for the geometry
expressions.
"""

from __future__ import annotations


def make_struct(**fields: str) -> str:
    """Build a ``named_struct`` expression with the given fields."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated only once.

    Spark doesn't eliminate common subexpressions inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
