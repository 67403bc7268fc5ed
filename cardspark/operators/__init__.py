"""DataFrame -> DataFrame operators of the extract and its reports."""
