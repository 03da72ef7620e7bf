"""Load, maintain and analyse the daily quotes of a stock exchange with Apache Spark."""

from quotelake.errors import InvalidQueryError, MissingTableError, NoInputError
from quotelake.lake import Lake
from quotelake.market import Market
from quotelake.session import get_session
from quotelake.sources.inbox import FileTable, Folder
from quotelake.sources.partitioning import BY_DAY, BY_MONTH

__all__ = [
    "BY_DAY",
    "BY_MONTH",
    "FileTable",
    "Folder",
    "InvalidQueryError",
    "Lake",
    "Market",
    "MissingTableError",
    "NoInputError",
    "get_session",
]
