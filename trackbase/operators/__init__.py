"""DataFrame -> DataFrame building blocks of the normalisation and its reports."""
