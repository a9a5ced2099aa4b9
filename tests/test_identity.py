"""Test that a scorer's fingerprint depends only on the code and configuration that determine its output."""

import json
import os
import subprocess
import sys

import pytest

from classgauge.operators.identity import fingerprint
from tests.support import write_files

# Module sources, each passing the SETTING placeholder to its scorer in a different way.
SCORERS = {
    "class_attribute": "class Client:\n site = SETTING\n def __call__(self, _): return self.site\nscorer = Client()",
    "global_of_a_method": "SITE = SETTING\nclass Client:\n def ask(self, _): return SITE\nscorer = Client().ask",
    "inherited_method": "class Base:\n def __call__(self, _): return SETTING\nclass Own(Base): pass\nscorer = Own()",
    "own_property": "class Site:\n name = property(lambda _: SETTING)\nscorer = lambda _: Site().name",
    "static_method": "class Site:\n name = staticmethod(lambda: SETTING)\nscorer = lambda _: Site.name()",
    "module_setting": "import project.settings\nscorer = lambda _: project.settings.SITE",
    "imported_helper": "from project.settings import site\nscorer = lambda _: site()",
    "imported_closure": "from project.settings import client\nask = client(SETTING)\nscorer = lambda _: ask()",
    "cached_helper": "import functools\nsite = functools.cache(lambda: SETTING)\nscorer = lambda _: site()",
    "environment": "from os import environ\nscorer = lambda _: environ['SCORING_SITE']",
    "named_variable": "import os\nNAME = 'SCORING_SITE'\nscorer = lambda _: os.getenv(NAME)",
    "set_of_instances": "class Client:\n all = set()\n site = SETTING\nscorer = Client()\nClient.all.add(scorer)",
    "with_libraries": """
import abc, dataclasses, enum, json, logging, multiprocessing, numpy, random, tempfile, time, urllib.request
log, LOCK, Mode = logging.getLogger(__name__), multiprocessing.Lock(), enum.Enum("Mode", "FAST SLOW")
@dataclasses.dataclass
class Client(abc.ABC):
    mode: Mode = Mode.FAST
    tags: set = dataclasses.field(default_factory=lambda: set("abcdef"))
    def __call__(self, content):
        with LOCK, tempfile.TemporaryFile():
            log.info("asking after %s", time.sleep(random.random()))
            return numpy.array(json.load(urllib.request.urlopen(SETTING, content)))
scorer = Client()
""",
}
FINGERPRINT_SCRIPT = """
import importlib, json, runpy, sys
fingerprint = runpy.run_path(sys.argv[1])["fingerprint"]
print(json.dumps({name: fingerprint(importlib.import_module(name).scorer) for name in sys.argv[2:]}))
"""


@pytest.fixture(scope="module")
def processes(tmp_path_factory) -> list[dict[str, str]]:
    """Return scorer fingerprints from three subprocesses: two with the same setting and one with a different setting."""

    def write_project(site: str) -> str:
        settings = "SITE = SETTING\ndef site(): return SITE\ndef client(site): return lambda: site"
        modules = {"project/__init__": "", "project/settings": settings, **SCORERS}
        files = {
            f"{name}.py": source.replace("SETTING", repr(site)).encode()
            for name, source in modules.items()
        }
        return write_files(tmp_path_factory.mktemp("project"), files)

    def run_in_subprocess(
        project_dir: str, site: str, hash_seed: str
    ) -> dict[str, str]:
        command = [
            sys.executable,
            "-c",
            FINGERPRINT_SCRIPT,
            fingerprint.__code__.co_filename,
            *SCORERS,
        ]
        env = os.environ | {"PYTHONHASHSEED": hash_seed, "SCORING_SITE": site}
        return json.loads(subprocess.check_output(command, cwd=project_dir, env=env))

    east_dir = write_project("east")
    west_dir = write_project("west")
    return [
        run_in_subprocess(east_dir, "east", "1"),
        run_in_subprocess(east_dir, "east", "2"),
        run_in_subprocess(west_dir, "west", "1"),
    ]


@pytest.mark.parametrize("name", SCORERS)
def test_fingerprint_is_stable_across_processes_and_changes_with_setting(
    processes, name
):
    baseline, rerun, changed = (fingerprints[name] for fingerprints in processes)
    assert baseline == rerun != changed


def test_fingerprint_distinguishes_repeated_object_references():
    east, west = {"site": "east"}, {"site": "west"}
    assert fingerprint([east, east, west]) != fingerprint([west, east, west])


def test_fingerprint_handles_unbound_closure_variable():
    def scorer(_content):
        return site

    unbound_fingerprint = fingerprint(scorer)
    site = "east"
    assert fingerprint(scorer) != unbound_fingerprint
