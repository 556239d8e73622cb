"""Graph analysis of transitive relationships among disciplines and among editors."""
