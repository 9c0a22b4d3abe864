"""Flight delay and cancellation analytics on Apache Spark."""

import logging

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
