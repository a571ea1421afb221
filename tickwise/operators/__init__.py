"""DataFrame operators.  Each takes and returns a DataFrame and composes with ``transform``."""
