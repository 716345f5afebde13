"""DataFrame -> DataFrame operators: relational building blocks and the catalog, dictionary, intake, review, crosswalk and audit rules built from them."""
