ln(list_sum([exp(z::DOUBLE - list_max(logits)) FOR z IN logits]))
    + (list_max(logits)::DOUBLE - logits[actual + 1])
