"""Jobs that train, apply and evaluate multinomial naive Bayes."""
