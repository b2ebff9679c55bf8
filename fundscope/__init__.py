"""fundscope: Spark-native analytics for research-funding data.

The package prepares funded-project and participation tables, matches
proposals to funded projects by vector similarity, drills down into the
partners and funding of the matches, profiles the data, and analyses the
collaboration network. Every operator is a ``DataFrame -> DataFrame``
transform; the ``plans`` modules compose them into jobs that read a folder
of tables.
"""

__version__ = "0.1.0"
