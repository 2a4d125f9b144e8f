"""Jobs that analyse genome sequence content and the similarity between genomes."""
