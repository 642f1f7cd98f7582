"""ML jobs on the star schema: peer search, clustering, care classification and entity resolution."""
