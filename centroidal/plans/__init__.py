"""Jobs over whole tables: training, labelling, saved-model audits, point versions."""
