"""Tests that serialized task code does not require this package to be installed on the executors."""

import subprocess
import sys

from pyspark import cloudpickle

from erario.llm import pii
from erario.llm.kneser_ney import KneserNeyModel
from erario.llm.language_id import LanguageIdentifier
from erario.llm.near_duplicates import duplicate_groups
from erario.llm.packing import SequencePacker
from erario.llm.search import top_k_neighbours
from erario.llm.semi_crf import SpanModel


def test_task_code_unpickles_without_package_installed():
    models = [KneserNeyModel, LanguageIdentifier, SequencePacker, SpanModel]
    payload = cloudpickle.dumps(
        [*models, pii.pattern_spans, duplicate_groups, top_k_neighbours]
    )
    worker_script = "import pickle, sys; sys.modules['erario'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", worker_script], input=payload, check=True)
