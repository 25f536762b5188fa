"""Price models: the direction classifier, per-symbol price forecasts, and evaluation against actual prices."""
