"""Entity resolution on Apache Spark: match messy records to trusted master records."""

import sys

from pyspark import cloudpickle
from namesake.models.embedders import HostedEmbedder, ReadyMadeVectors, TrigramEmbedder
from namesake.operators.documents import prepare_records, to_documents
from namesake.operators.judges import AgreementJudge, ChatJudge
from namesake.operators.neighbours import knn_join
from namesake.plans.index import VectorIndex
from namesake.plans.master import MasterTable
from namesake.plans.search import EXACT
from namesake.plans.settings import Settings
from namesake.runtime import scratch_scope
from namesake.session import build_session
from namesake.sources.deliveries import Delivery

__all__ = [
    "EXACT",
    "AgreementJudge",
    "ChatJudge",
    "Delivery",
    "HostedEmbedder",
    "MasterTable",
    "ReadyMadeVectors",
    "Settings",
    "TrigramEmbedder",
    "VectorIndex",
    "build_session",
    "prepare_records",
    "scratch_scope",
    "to_documents",
]

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
