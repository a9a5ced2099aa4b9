"""Scorer fingerprinting, to check whether a scorer matches the one used by an earlier process.

Pickles aren't stable across processes, so the fingerprint hashes what determines the predictions instead: the code,
its captured values, and the globals, class attributes, module settings and environment variables that it
references. Installed libraries aren't traversed, because their caches and counters differ between processes.
The fingerprint can't detect changes to a file that a scorer reads, or a new model behind the same endpoint.
"""

import hashlib
import os
import sys
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Set
from contextlib import suppress
from itertools import count
from pathlib import PurePath
from types import CodeType, FunctionType, MethodType, ModuleType

_PRIMITIVE_TYPES = str | bytes | int | float | complex | None
_LIBRARY_FOLDERS = {"site-packages", "dist-packages"}


def _is_library_module(module_name: str | None) -> bool:
    """Check whether a module belongs to the standard library or an installed package, not the scorer's project."""
    module_path = PurePath(
        getattr(sys.modules.get(module_name), "__file__", None) or ""
    )
    return (module_name or "").partition(".")[
        0
    ] in sys.stdlib_module_names or not _LIBRARY_FOLDERS.isdisjoint(module_path.parts)


def _walk_code_objects(code: CodeType) -> Iterator[CodeType]:
    yield code
    for constant in code.co_consts:
        if isinstance(constant, CodeType):
            yield from _walk_code_objects(constant)


def _iter_closure_values(function: FunctionType) -> Iterator:
    for cell in function.__closure__ or ():
        # A cell is empty until its variable is assigned.
        with suppress(ValueError):
            yield cell.cell_contents


def _lookup_names(namespace: Mapping[str, object], names: Set[str]) -> list:
    return [namespace[name] for name in sorted(names & namespace.keys())]


def _iter_references(function: FunctionType, names: Set[str]) -> Iterator:
    """Yield a function's closure values, and the globals and project module attributes that ``names`` resolve to."""
    queue = [
        *_iter_closure_values(function),
        *_lookup_names(function.__globals__, names),
    ]
    visited_modules = set()
    for value in queue:
        if (
            isinstance(value, ModuleType)
            and value not in visited_modules
            and not _is_library_module(value.__name__)
        ):
            visited_modules.add(value)
            queue += _lookup_names(vars(value), names)
        is_imported = (
            isinstance(value, FunctionType | type)
            and value.__module__ != function.__module__
        )
        # Functions created by a library factory capture their settings, so they can't be identified by name alone.
        if (
            is_imported
            and _is_library_module(value.__module__)
            and "<locals>" not in value.__qualname__
        ):
            yield f"{value.__module__}.{value.__qualname__}"
        else:
            yield value


def _function_parts(function: FunctionType) -> list:
    code_objects = list(_walk_code_objects(function.__code__))
    names = {name for code in code_objects for name in code.co_names}
    dependencies = [
        *(function.__defaults__ or ()),
        *(function.__kwdefaults__ or {}).values(),
        *_iter_references(function, names),
    ]
    if not names.isdisjoint({"environ", "getenv"}):
        candidate_keys = (
            *dependencies,
            *(constant for code in code_objects for constant in code.co_consts),
        )
        dependencies += [
            (key, os.environ[key])
            for key in candidate_keys
            if isinstance(key, str) and key in os.environ
        ]
    return [function.__code__, *dependencies]


def _class_parts(cls: type) -> list:
    members = vars(cls).items()
    if _is_library_module(cls.__module__):
        return [
            cls.__qualname__,
            *(
                member.__code__
                for _, member in members
                if isinstance(member, FunctionType)
            ),
        ]
    # Skip dunder attributes other than methods, since Python stores line numbers and caches in them.
    user_members = [
        (name, member)
        for name, member in members
        if isinstance(member, FunctionType) or not name.startswith("__")
    ]
    return [cls.__qualname__, cls.__bases__, *user_members]


def _object_parts(value: object) -> list:
    try:
        reduced = value.__reduce_ex__(4)
    except Exception:
        # Unpicklable objects such as locks and connections don't affect predictions. The exception varies by type.
        return [type(value)]
    if isinstance(reduced, str):
        return [reduced, getattr(value, "__wrapped__", None)]
    return [
        list(part) if index > 2 and isinstance(part, Iterator) else part
        for index, part in enumerate(reduced)
    ]


def _parts(value: object, seen: ChainMap) -> Iterable:
    match value:
        case ModuleType():
            return [value.__name__]
        case CodeType():
            return [value.co_code, value.co_names, value.co_consts]
        case FunctionType():
            return _function_parts(value)
        case MethodType():
            return [value.__func__, value.__self__]
        case staticmethod() | classmethod():
            return [value.__func__]
        case property():
            return [value.fget]
        case type():
            return _class_parts(value)
        case Set():
            return sorted(_hash_object(member, seen.new_child()) for member in value)
        case Mapping():
            return [] if value is os.environ else value.items()
        case list() | tuple():
            return value
    return _object_parts(value)


def _hash_object(root: object, seen: ChainMap) -> str:
    """Hash an object graph. ``seen`` maps visited ids to (index, object), keeping objects alive to prevent id reuse."""
    digest = hashlib.sha256()
    stack = [root]
    counter = count()
    while stack:
        value = stack.pop()
        if isinstance(value, _PRIMITIVE_TYPES):
            digest.update(
                b"%b\0" % (value if isinstance(value, bytes) else ascii(value).encode())
            )
        elif id(value) in seen:
            digest.update(b"#%d\0" % seen[id(value)][0])
        else:
            # Don't memoize constants: their identity differs between freshly compiled and cached modules.
            if not isinstance(value, tuple | frozenset):
                seen[id(value)] = next(counter), value
            parts = list(_parts(value, seen))
            digest.update(b"%d(" % len(parts))
            stack += parts
    return digest.hexdigest()


def fingerprint(scorer: object) -> str:
    """Return a digest of a callable's code and the values it captures or references, without exposing them."""
    return _hash_object(scorer, ChainMap())[:16]
