"""Score texts with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
Each of its tables sends a customer to a parent restaurant shared by all contexts, whose own tables draw from a uniform
distribution over the vocabulary plus one unknown word. Gibbs sampling draws several seating arrangements, and a
token's probability is the mean of its predictive probabilities under them.

No words or bigrams are pruned from the training texts, and no counts are broadcast or collected:

* ``grid`` partitions words into stripes and bigrams into cells, so that no task holds a whole restaurant;
* ``seating`` implements the sampler that runs within each task;
* ``fitting`` computes the counts and runs the Gibbs sweeps, and ``scoring`` routes each token to its cell.
"""

from tarnworks.llm.perplexity.fitting import LanguageModel, fit_language_model
from tarnworks.llm.perplexity.scoring import score_texts
from tarnworks.llm.perplexity.seating import Prior

__all__ = ["LanguageModel", "Prior", "fit_language_model", "score_texts"]
