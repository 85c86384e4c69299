"""DataFrame -> DataFrame operators.  Each takes column names as parameters,
never collects rows and never creates or stops a session, so they compose with
``df.transform``."""
