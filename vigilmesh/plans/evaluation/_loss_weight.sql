(1 / [67343, 45927, 11656, 995, 52][actual + 1])
